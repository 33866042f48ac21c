"""Preparation of text corpora for language-model training.

Every module holds one operator that works on a table of documents (or
vectors); :mod:`eventlens.llm.jobs` applies them to stored tables. Nothing else
in the library imports this package.
"""
