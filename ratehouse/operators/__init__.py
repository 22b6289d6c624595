"""Reusable operators: keyed upserts and merge replay, ordered numbering, key and bounds checks."""
