"""Readers and writers for files and staged tables."""
