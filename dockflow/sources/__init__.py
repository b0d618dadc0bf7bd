"""Readers and writers at the edges: the log, catalogs, name lists, snapshot and sinks."""
