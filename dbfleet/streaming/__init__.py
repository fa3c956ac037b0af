"""Structured Streaming jobs: change feeds and windowed alerts."""
