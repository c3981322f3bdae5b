"""DataFrame utilities for very large tables and skewed keys."""
