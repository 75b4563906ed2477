"""Training data preparation for language models: filtering, deduplication, PII masking, tokenization and packing.

Operators accept any DataFrame with ``doc_id`` and ``text`` columns. Other columns are never read, regardless of
their names. Nothing else in the library depends on this package.
"""
