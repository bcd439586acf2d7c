"""Structured Streaming versions of the zone jobs, fed by landed files."""
