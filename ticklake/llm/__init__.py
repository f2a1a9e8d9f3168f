"""Operators on large text corpora: filtering, deduplication, mixing, tokens and archives."""
