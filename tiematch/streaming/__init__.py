"""Incremental versions of the readers and audits, built on Structured Streaming."""
