"""Structured Streaming jobs over the feeds, with restartable state and change-log results."""
