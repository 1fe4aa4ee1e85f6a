"""Incremental jobs over arriving fact files."""
