"""Readers and writers for delivered tables and files."""
