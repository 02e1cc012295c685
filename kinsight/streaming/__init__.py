"""Structured Streaming jobs fed by newly arrived impression files."""
