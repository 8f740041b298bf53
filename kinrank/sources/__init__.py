"""Readers and writers: declared table schemas, delivered text lines, result files."""
