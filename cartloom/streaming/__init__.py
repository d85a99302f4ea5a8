"""Structured Streaming jobs over the production feed of cart lines."""
