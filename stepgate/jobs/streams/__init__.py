"""Streaming jobs for the meter feeds."""
