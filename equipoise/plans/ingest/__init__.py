"""Ingestion of landed pages, lookups, files and requests into typed tables."""
