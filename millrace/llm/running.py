"""Running totals over tables of any size, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of each group are dealt to. A part is sorted in one task.
PARTS = 4096


def running_total(rows: DataFrame, value: str, key: str, by: str | None = None, ties: tuple[str, ...] = (),
                  seed: int = 0, parts: int = PARTS) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows ahead of each row, per value of ``by``.

    Rows stand in the order of a hash of ``key``. They are dealt to ``parts`` parts by that hash,
    each part is sorted on its own, and the parts' sums give each part its start. So no group is
    ever sorted in one task, and the result depends on the rows alone, not on their partitioning.
    Rows with one ``key`` follow the ``ties`` columns; rows equal in those too are interchangeable.
    NULL is a group of its own.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    group, null = (F.coalesce(F.col(by).cast("string"), F.lit("")), F.col(by).isNull()) if by else (F.lit(""), F.lit(False))
    dealt = rows.withColumns({"_order": order, "_part": F.pmod(order, F.lit(parts)), "_group": group, "_null": null})
    slot = ["_null", "_group", "_part"]
    sums = dealt.groupBy(*slot).agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy("_null", "_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*slot, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*slot).orderBy("_order", key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = within.join(starts, slot).withColumn("before", F.col("_start") + F.col("_within"))
    return joined.select(*rows.columns, "before")
