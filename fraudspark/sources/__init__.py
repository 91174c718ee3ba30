"""Readers and writers for CSV exports, the raw zone, published tables, tracking and reports."""
