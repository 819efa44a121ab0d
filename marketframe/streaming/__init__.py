"""Structured Streaming jobs over landed messages and trades."""
