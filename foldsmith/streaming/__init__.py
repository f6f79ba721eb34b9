"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and a `JobOutput`, processes all available input, and
returns the resulting table. Rerunning a job with the same output resumes from its checkpoint.
"""
