"""Tokenization: encoding text to token ids and decoding it back."""
