"""Readers and writers for tables, landed responses, CSV reports, image directories, ZIP archives and databases."""
