"""Structured Streaming jobs over landed event files and condition readings."""
