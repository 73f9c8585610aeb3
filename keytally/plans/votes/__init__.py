"""User counts by current favourite colour, computed from a topic of ``user,colour`` lines."""
