"""Batch operators over keyed rows. All assume the data may be heavily skewed toward a single key."""
