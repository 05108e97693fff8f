"""Incremental jobs on Structured Streaming: job states, active counts and status refresh."""
