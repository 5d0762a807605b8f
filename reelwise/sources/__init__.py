"""Readers and writers for typed tables, raw files, reports and mutable tables."""
