"""Data sources and sinks: extracts, message logs and the warehouse."""
