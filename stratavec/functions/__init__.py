"""Column expressions and array helpers for seeded sampling, vectors, walk paths and timestamps."""
