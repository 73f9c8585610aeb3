"""Account balances from a topic of JSON transactions keyed by account."""
