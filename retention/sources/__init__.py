"""Readers and writers for the raw tables, with their declared schemas."""
