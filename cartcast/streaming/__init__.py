"""Structured Streaming jobs that monitor an input directory and resume from checkpoints."""
