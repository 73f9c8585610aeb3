"""Statistics over a topic of JSON payments keyed by transaction ID."""
