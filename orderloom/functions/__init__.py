"""Column expressions for parsing and normalising raw strings: codes, emails, timestamps and monetary amounts."""
