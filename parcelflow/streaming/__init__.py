"""Structured Streaming versions of the fetch-log and staging jobs."""
