"""Structured Streaming jobs over vendor deliveries."""
