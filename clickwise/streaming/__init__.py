"""Structured Streaming jobs that keep tables current as events arrive."""
