"""Readers and writers for tables, text files, CSV copies and the report store."""
