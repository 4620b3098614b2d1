"""Schemas, readers and writers of the demand tables."""
