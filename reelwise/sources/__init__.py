"""Readers and writers for declared tables, ingested archives, Feather files, CSV and reports."""
