"""Readers and writers for the event log, factor tables and request log."""
