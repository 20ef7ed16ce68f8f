"""Readers and writers: typed CSV loads, warehouse loads and table sinks."""
