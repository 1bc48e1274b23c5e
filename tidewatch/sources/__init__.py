"""Readers and writers: line tables, score records, rule packs, partitioned sinks."""
