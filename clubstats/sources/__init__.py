"""Readers and writers: input tables, text sheets, CSV and JSON files, and the table store."""
