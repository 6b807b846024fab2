"""Data sources and sinks: files, shared storage and the catalog."""
