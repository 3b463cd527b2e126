"""Power-grid analytics over archived readings."""
