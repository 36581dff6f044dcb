"""Readers and writers: landed input tables, delimited files, JSON documents,
file landing and the table sinks the jobs write to."""
