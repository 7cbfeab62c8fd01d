"""Operators that turn a text corpus into training data: counting, deduplication, filtering, mixing, packing."""
