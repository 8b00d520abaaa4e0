"""Structured Streaming jobs over export files, register changes and labels."""
