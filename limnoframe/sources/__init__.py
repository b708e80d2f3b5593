"""Ingest of raw tables into clean keyed tables, and table sinks."""
