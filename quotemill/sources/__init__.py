"""Data sources and sinks: input directories, landed files and data lake tables."""
