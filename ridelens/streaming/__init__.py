"""Structured Streaming jobs that keep the counters, the store and the reports current."""
