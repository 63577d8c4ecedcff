"""Structured Streaming jobs. Each ``start_*`` function returns a running query that resumes from its checkpoint."""
