"""Structured Streaming forms of the jobs: sources, incremental ingest and sinks."""
