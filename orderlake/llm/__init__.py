"""Operators for preparing text corpora: scoring, deduplicating, cleaning, formatting and packing documents."""
