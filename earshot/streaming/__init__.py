"""Structured Streaming jobs over session files. Each processes new data since its checkpoint, then stops."""
