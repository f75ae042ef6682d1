"""Preparation of text for language-model training: cleaning, deduplication, tokens and packing."""
