"""Structured Streaming jobs: the feed and its downstream consumers."""
