"""Batch jobs that write to a destination and are safe to rerun after an interruption."""
