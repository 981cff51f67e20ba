"""Structured Streaming versions of the running reports, with checkpoints and replay-safe outputs."""
