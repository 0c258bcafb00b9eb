"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents
``(doc_id, text, lang, source, n_chars)`` together with the report that
applies it to the whole table of a folder. Each operator says which columns of
its input it keeps.
"""
