"""Sales metrics computed from the loaded tables."""
