"""Readers for input tables and files, and result storage for restartable jobs."""
