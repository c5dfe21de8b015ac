"""Streaming and incremental jobs: the response stream and the panel refresh."""
