"""Data sources and sinks: CSV downloads, staging, scratch and published tables."""
