"""Structured Streaming forms of the jobs and the replay-safe micro-batch runner."""
