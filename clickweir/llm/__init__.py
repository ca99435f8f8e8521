"""Operators that turn a corpus into training data for language models.

Cleaning: `quality`, `line_dedup`, `simhash`, `suffix_dedup` and `language_model`.
Encoding: `bpe`, `chat`, `packing` and `token_files`. Retrieval: `impact_search`.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library imports this package.
"""
