"""Readers for raw exports and writers for curated tables, on any file system that Spark supports."""
