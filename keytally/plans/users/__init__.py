"""Joins across topics, using the user name as the join key."""
