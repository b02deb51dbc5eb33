"""Data sources and sinks: folders, topics, stored tables and databases."""
