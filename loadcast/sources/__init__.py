"""Readers and writers: named tables, tolerant CSV exports, the model registry and result files."""
