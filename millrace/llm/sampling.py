"""Samples of a fixed size from tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 10**12


def hashed_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """``n`` of the rows at most, chosen by a hash of ``key``: the same ones in every run.

    The hash lets about four times ``n`` rows through, and only these are sorted, so no task gets more
    as the table grows.
    """
    order = F.xxhash64(key)
    passed = min(_RANGE, 4 * n * _RANGE // max(rows.count(), 1) + 1)
    return rows.where(F.pmod(order, F.lit(_RANGE)) < passed).orderBy(order).limit(n)
