"""Storage layer: lakehouse tables, scratch space and small control files."""
