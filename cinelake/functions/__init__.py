"""Column-level functions: casts, JSON documents, genre tokens, names and dated paths."""
