"""Air samples and their laboratory analyses."""
