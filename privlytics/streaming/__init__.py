"""Structured Streaming sources, message decoding and streaming jobs."""
