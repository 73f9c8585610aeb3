"""Quality filtering by weak supervision."""
