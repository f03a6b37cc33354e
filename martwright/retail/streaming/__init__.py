"""Streaming ingestion of files from a landing directory into tables."""
