"""Counts, sessions, navigation and models over a topic of JSON page views keyed by user."""
