"""Preparing text corpora for language models: deduplication, scoring, tokens, search and archives."""
