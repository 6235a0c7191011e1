"""Readers and writers: history tables, query catalogs, run logs and the run archive."""
