"""Structured Streaming jobs: ingest with quarantine, deduplication, enrichment, event-time
windows and sessions, with checkpointed, replay-safe sinks."""
