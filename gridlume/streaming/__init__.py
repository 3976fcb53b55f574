"""Structured Streaming jobs. Each stores its checkpoints, state and output in one folder and resumes from it."""
