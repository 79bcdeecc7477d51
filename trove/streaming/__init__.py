"""Structured Streaming jobs over message exports."""
