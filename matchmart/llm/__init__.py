"""Prepare text for language model training: extraction, filtering, deduplication, tokenization and packaging.

`queries` applies each operator to a folder of corpus tables. Nothing outside this package depends on it.
"""
