"""Structured Streaming jobs: monthly report, corrections upsert, continuous import."""
