"""Structured Streaming versions of the preparation, counting and answering jobs."""
