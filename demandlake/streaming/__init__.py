"""Structured Streaming ingestion of the readings feed and the aggregates kept from it."""
