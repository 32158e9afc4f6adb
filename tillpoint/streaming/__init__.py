"""Structured Streaming jobs that keep sales and stock figures current."""
