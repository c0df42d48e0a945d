"""Preparation of text corpora: deduplication, filtering, extraction, archives and tokens."""
