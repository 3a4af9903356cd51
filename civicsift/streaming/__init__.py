"""Structured Streaming jobs over the project update feed and raw spending files."""
