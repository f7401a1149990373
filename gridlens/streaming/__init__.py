"""Structured Streaming jobs over the raw feeds, with idempotent batch sinks."""
