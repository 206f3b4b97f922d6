"""Structured Streaming jobs over the review feed as its files land."""
