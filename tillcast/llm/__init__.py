"""Text corpus preprocessing for LLM training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Operators that add columns overwrite existing columns of the same name and preserve all others.
Nothing else in tillcast imports this package.
"""
