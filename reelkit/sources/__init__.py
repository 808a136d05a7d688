"""Readers for the raw film sources and writers for published tables."""
