"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns are
ignored or passed through. Nothing else in the library depends on this package.
"""
