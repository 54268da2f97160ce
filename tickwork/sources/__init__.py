"""Readers for tables, message logs, topics and the NDJSON latency log."""
