"""Structured Streaming jobs with durable checkpoints."""
