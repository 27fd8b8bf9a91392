"""Streaming jobs over landing folders, with checkpointed progress."""
