"""Structured Streaming jobs over the order status feed."""
