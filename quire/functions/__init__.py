"""Column-level building blocks: text, ids, vectors and report formatting."""
