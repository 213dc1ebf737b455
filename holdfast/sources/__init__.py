"""Readers and writers for tables, reports, text exports and saved models."""
