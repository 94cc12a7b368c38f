"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. In addition to the core dependencies, it requires `regex`,
`tokenizers` and `zstandard`.
"""
