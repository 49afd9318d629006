"""Incremental feature and prediction updates with Structured Streaming."""
