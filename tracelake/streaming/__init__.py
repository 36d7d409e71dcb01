"""Continuous ingestion and live charts with Structured Streaming."""
