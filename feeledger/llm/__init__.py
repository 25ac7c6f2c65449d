"""Operators for preparing language-model training data: text cleaning, scoring, deduplication and packing."""
