"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and ignore
other columns. Nothing else in the library depends on this package.
"""
