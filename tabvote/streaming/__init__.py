"""Structured Streaming jobs. Each keeps its checkpoint and output tables in one directory."""
