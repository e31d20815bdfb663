"""Structured Streaming jobs over log lines shipped from running applications."""
