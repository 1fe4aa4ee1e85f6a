"""Readers, writers and published snapshots."""
