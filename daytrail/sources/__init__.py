"""Data sources and sinks: raw feeds, bronze directories, stored tables and the catalog."""
