"""Streaming jobs over monthly files as they land."""
