"""Operators for preparing text corpora: deduplication, tokens, language, quality and scoring."""
