"""Structured Streaming jobs over arriving orders and lines."""
