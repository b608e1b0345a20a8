"""Structured Streaming jobs. All jobs retain late-arriving data and resume from a checkpoint in the store."""
