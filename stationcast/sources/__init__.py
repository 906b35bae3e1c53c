"""Readers and writers for station files, datasets, metadata and stored tables."""
