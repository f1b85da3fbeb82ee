"""Column-level functions: time parsing, JSON handling and geometry."""
