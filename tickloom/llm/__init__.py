"""LLM training data preparation: archives, extraction, filtering, deduplication and tokenization.

This package uses shared helpers from the rest of the library, which never imports it. Operators
that add columns preserve existing columns and overwrite any with the same name.
"""
