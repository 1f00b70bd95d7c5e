"""Structured Streaming jobs.

Each job incrementally processes the rows that other systems or batch jobs have appended to a table
since its last run with the same ``out_dir``, then updates and returns its stored result.
"""
