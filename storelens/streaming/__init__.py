"""Structured Streaming jobs over the change feed and catalog exports."""
