"""Structured Streaming loads over landed tables, restartable from their checkpoints."""
