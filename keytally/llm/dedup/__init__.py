"""Detect and remove duplicate content in a corpus."""
