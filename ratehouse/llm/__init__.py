"""Preparing text corpora for language-model training: language, quality, duplicates, privacy, tokens and packing."""
