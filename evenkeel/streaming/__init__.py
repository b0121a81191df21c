"""Structured Streaming jobs. Each stores its tables in a journal and can resume after a restart."""
