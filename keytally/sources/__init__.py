"""Storage for records and results: topics, stored tables and durable views.

Stored data is never overwritten or deleted. Each write goes to a new folder that is committed with
an atomic rename, so readers never see a partial batch.
"""
