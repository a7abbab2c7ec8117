"""Readers and writers: input tables, streams and keyed sinks."""
