"""Preparing text collections for training language models: scoring, deduplication, mixing, sharding and token output."""
