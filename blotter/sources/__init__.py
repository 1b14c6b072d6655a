"""Data sources and sinks: feeds, files, databases and stored tables."""
