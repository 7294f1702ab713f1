"""Structured Streaming jobs over arriving CSV deliveries."""
