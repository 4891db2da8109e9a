"""Readers and writers: input tables, page archives, topics and the serving store."""
