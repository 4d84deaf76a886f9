"""Structured Streaming jobs over landed payload and observation files."""
