"""Corpus operators: cleaning, deduplicating and packing text for language-model training."""
