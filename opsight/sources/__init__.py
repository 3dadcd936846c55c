"""Readers for raw line tables, text files, JSON and streams."""
