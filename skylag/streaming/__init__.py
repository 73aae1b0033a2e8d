"""Structured Streaming jobs over the raw flight feed."""
