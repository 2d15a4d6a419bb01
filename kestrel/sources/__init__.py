"""Readers, writers and work folders."""
