"""Reusable DataFrame transformations, parameterized by column name and independent of any table."""
