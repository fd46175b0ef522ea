"""Structured Streaming jobs. They never drop late data and resume from their checkpoints on restart."""
