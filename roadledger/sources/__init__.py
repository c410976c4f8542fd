"""Schemas, readers and writers for data sources and storage."""
