"""Structured Streaming versions of the detail loads and the running counters."""
