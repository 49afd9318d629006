"""Batch job definitions that apply operators to input tables and save the results."""
