"""Structured Streaming jobs. Each processes the data that is new since its last run, then stops."""
