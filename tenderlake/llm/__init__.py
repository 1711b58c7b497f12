"""Corpus preparation for LLM training: filtering, deduplication, tokenization, packing and search.

The operators take DataFrames with `doc_id` and `text`, or `vec_id` and `embedding`. Nothing else in
the library depends on this package.
"""
