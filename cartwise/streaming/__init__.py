"""Structured Streaming jobs over trip deliveries."""
