"""Structured Streaming jobs over arriving export files and holdings lines."""
