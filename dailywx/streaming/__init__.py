"""Event-driven ingest with Structured Streaming."""
