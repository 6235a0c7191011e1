"""Structured Streaming jobs: continuous log archiving and live execution counters."""
