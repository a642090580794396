"""Preparation of text corpora for language-model training: filtering, deduplication, sharding and packing.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column; extra columns are allowed.
Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
