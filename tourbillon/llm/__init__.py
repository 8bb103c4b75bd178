"""Preparation of language-model training data: scoring, cleaning, deduplication, mixing, archives."""
