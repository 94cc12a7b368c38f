"""Table operators. Each takes DataFrames and returns one, and can be used on its own."""
