"""Prepare text corpora for language-model training: filter, deduplicate, mix and encode.

Each module implements one DataFrame operator; :mod:`tillhouse.llm.jobs` applies them to a folder of
tables. Nothing else in the library depends on this package.
"""
