"""Readers and writers: stored tables, delivered feed files, report sinks."""
