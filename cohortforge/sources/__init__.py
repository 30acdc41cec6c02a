"""Readers and writers: input tables, delivered CSV files, result folders and stored tables."""
