"""Column-expression helpers: JSON field reads, time arithmetic, id handling."""
