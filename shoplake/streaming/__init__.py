"""Structured Streaming versions of the loads: landed rows processed as they arrive."""
