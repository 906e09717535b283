"""Structured Streaming jobs over delivered record batches."""
