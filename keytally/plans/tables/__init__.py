"""Keyed topics read as tables: latest values, compaction, history and binary-encoded counts."""
