"""Structured Streaming jobs that give exact results despite duplicate or arbitrarily late rows."""
