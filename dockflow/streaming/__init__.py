"""Structured Streaming jobs: the live snapshot and the stateful views."""
