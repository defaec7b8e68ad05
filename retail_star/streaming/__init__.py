"""Structured Streaming jobs over landing files of raw invoice lines."""
