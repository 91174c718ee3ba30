"""Structured Streaming jobs over the transaction feed, fraud reports and incoming files."""
