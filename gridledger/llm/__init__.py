"""Preparation of language-model training data: one module per operation.

Every module works on a table of documents (``doc_id, text, lang, source,
n_chars``) or of conversations (``conv_id, turn, role, text``).  Columns other
than the ones an operation names pass through or are ignored.
"""
