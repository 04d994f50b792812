"""Structured Streaming jobs: file pickup, validation, de-duplication, running counts."""
