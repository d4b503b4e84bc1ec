"""Data sources and sinks: raw feeds, flat files, scratch storage and published tables."""
