"""Web archive (WARC) support: record parsing, file I/O, and records derived from responses."""
