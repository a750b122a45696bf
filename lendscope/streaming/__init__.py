"""Structured Streaming jobs over feed files arriving in a landing folder."""
