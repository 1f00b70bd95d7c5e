"""Readers and writers: warehouse tables, xlsx workbooks and CSV extracts."""
