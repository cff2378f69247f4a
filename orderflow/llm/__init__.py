"""Operators for language-model training data: cleaning, deduplication, mixing and storage."""
