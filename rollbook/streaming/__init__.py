"""Structured Streaming jobs that process files incrementally and resume from checkpoints."""
