"""Preparing text corpora for model training: cleaning, deduplication, tokens, search, packing."""
