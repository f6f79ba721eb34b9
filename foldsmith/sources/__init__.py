"""Readers for tables, delimited files, raw files and archives, and writers for job outputs."""
