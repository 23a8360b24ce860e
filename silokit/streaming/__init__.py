"""Structured Streaming building blocks: per-channel device state and exactly-once table sinks."""
