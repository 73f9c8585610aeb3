"""Applications and reports, with one package per domain.

In each package, ``records`` decodes and encodes payloads, ``reports`` contains batch DataFrame
transformations, and ``jobs`` contains code that maintains state or writes output. ``queries`` runs
each of them on an input directory, as a function of ``(spark, data_dir)``. The ``.sql`` file named
after a query is an independent reference implementation used by the tests.
"""
