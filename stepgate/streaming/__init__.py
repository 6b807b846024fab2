"""Streaming targets that resume from their checkpoints."""
