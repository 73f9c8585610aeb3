"""Data layout of documents for storage and training."""
