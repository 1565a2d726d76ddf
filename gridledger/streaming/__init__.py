"""Incremental jobs on Structured Streaming: load-once ingest, exactly-once
fact consumption, monthly refresh and streaming monitors."""
