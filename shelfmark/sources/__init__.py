"""Readers and writers: feed tables, CSV extracts, partitioned table sinks."""
