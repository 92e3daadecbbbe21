"""Readers and writers at the edges of the jobs."""

from voucherlake.sources.tables import read_input, read_inputs, table_path

__all__ = ["read_input", "read_inputs", "table_path"]
