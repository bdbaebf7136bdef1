"""Reading and writing the freight tables."""
