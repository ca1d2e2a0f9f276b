"""Domain-agnostic DataFrame transformations that handle skewed keys."""
