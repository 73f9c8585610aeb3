"""Word frequencies in a topic of text lines."""
