"""Incremental jobs on Structured Streaming over arriving line files."""
