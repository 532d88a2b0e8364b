"""Structured Streaming jobs. Each job stores its tables and offsets under a single folder."""
