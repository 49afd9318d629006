"""Ingest raw text files into typed tables."""
