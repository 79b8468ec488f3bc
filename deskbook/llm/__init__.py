"""Preparing text, pages and vectors as training data: scoring, de-duplication, mixing and sharding."""
