"""Column-level helpers: parsing, rescue, keys, intervals and quality rules."""
