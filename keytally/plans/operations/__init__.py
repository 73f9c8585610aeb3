"""Topic operations: archiving, dead letters, audits, replays and running all applications."""
