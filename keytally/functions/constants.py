"""Helpers for building large literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a single literal from nested numeric lists; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
