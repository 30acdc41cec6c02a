"""Structured Streaming jobs.

Each job reads the unprocessed files of an input table, updates its stored tables in ``out_dir`` and returns their
state. A rerun with the same ``out_dir`` resumes from the checkpoint.
"""
