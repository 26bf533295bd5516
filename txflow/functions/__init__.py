"""Column-level helpers: JSON field typing, amounts, timestamps, CSV text."""
