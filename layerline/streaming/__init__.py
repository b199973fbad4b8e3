"""Structured Streaming forms of the load, the checks and the volume monitor."""
