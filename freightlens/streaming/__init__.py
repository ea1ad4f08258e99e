"""Structured Streaming jobs. They never drop late data and resume exactly where they stopped."""
