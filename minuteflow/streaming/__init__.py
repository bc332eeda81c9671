"""Structured Streaming jobs over vendor files arriving in a landing folder."""
