"""Structured Streaming: topic messages, landing, incremental ingest, upserts and live aggregates."""
