"""Structured Streaming jobs: scoring messages and keeping monitoring state."""
