"""Incremental per-key analytics over tables and event streams, built on PySpark.

``functions``  column expressions for text, JSON payloads, timestamps and binary counts
``sources``    topics, stored tables and materialized views
``operators``  batch operators that handle key skew
``streaming``  components for running those operators as restartable streaming jobs
``plans``      applications and reports, one package per domain
``cli``        the command-line interface
``llm``        optional corpus preparation for language models
"""

__version__ = "0.1.0"
