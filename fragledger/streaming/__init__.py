"""Structured Streaming jobs. None uses a watermark, so late-arriving kills are never dropped."""
