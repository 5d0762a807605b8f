"""Reusable DataFrame transformations and reports."""
