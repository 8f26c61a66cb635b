"""Mixing sources to target weights, along a curriculum that changes over the training run.

Each source has a target: the words that the mix takes from it. Its weight may rise or fall during
the run. The integral of that schedule says how many of the target's words are due at any time, and
its inverse gives every copy of a document the time at which it is due: its training position. All
copies are sorted by it, which gives each its place in the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.running import PARTS, running_total
from millrace.llm.storage import stored
from millrace.llm.text import count_words
from millrace.sources.tables import read_table

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Relative rate at the start and at the end of the run, for the sources of each weight: the heaviest
#: sources fade, the lightest grow. Only the course over time depends on these, not the targets.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``kind`` (place among the weights) and ``target`` per source.

    ``sizes`` has one row per source with its ``source_size``. Sources take the weights in code
    point order, NULL last, and share the sum of all sizes by weight. No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by weight. Sources reach
    that limit in the order of limit over weight, so the share per weight of those that stay below
    it is the largest one that any prefix of that order leaves.
    """
    ranked = sizes.withColumn("kind", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights))
    weighted = ranked.withColumns(
        {
            "_weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("kind")),
            "_limit": F.col("source_size") * float(max_repeats),
        }
    )
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(ahead), F.lit(0.0))
    shared = weighted.withColumn("_share", left / F.sum("_weight").over(rest))
    target = F.least(F.col("_limit"), F.max("_share").over(every) * F.col("_weight"))
    return shared.select("source", "source_size", F.col("kind").cast("int").alias("kind"), target.alias("target"))


def time_due(part: Column, start: Column, end: Column) -> Column:
    """When a rate that runs straight from ``start`` to ``end`` has delivered ``part`` (0 to 1) of its total.

    The delivery up to time t is ``start * t + (end - start) * t^2 / 2``; this solves it for t.
    """
    due = part * (start + end) / 2
    return F.least(F.lit(1.0), 2 * due / (start + F.sqrt(start * start + 2 * (end - start) * due)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, ramps: tuple[tuple[float, float], ...] = RAMPS,
                max_repeats: int = MAX_REPEATS, seed: int = 0, parts: int = PARTS) -> DataFrame:
    """How often and when each document is trained on.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words; NULL counts as 0). The result has these
    with ``source_size``, ``target``, ``positions`` (a time from 0 to 1 for each copy in the mix, none
    for a document left out) and ``places`` (the number of each copy in the training order of the whole
    mix, from 0). A source is run through in a fixed shuffled order, again and
    again, until its target is reached; the document at the end is in if most of it fits. So a
    source misses its target by half a document at most, and none comes more than ``max_repeats``
    times. Sources without words get no positions.
    """
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    known = stored(docs.select("doc_id", "source", size, F.monotonically_increasing_id().alias("_row")))
    sizes = known.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    placed = running_total(known, "size", "doc_id", by="source", ties=("size",), seed=seed, parts=parts)
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    fits = (F.col("target") - F.col("before") - F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.greatest(F.ceil(fits), F.lit(0))).otherwise(0)
    ramp = [F.get(F.array(*[F.lit(float(r[i])) for r in ramps]), F.col("kind") % len(ramps)) for i in (0, 1)]
    counted = rows.withColumns({"_copies": copies.cast("int"), "_start": ramp[0], "_end": ramp[1]})
    positions = F.when(
        F.col("_copies") > 0,
        F.transform(
            F.sequence(F.lit(0), F.col("_copies") - 1),
            lambda k: time_due((F.col("before") + k * F.col("source_size")) / F.col("target"), F.col("_start"), F.col("_end")),
        ),
    )
    document = ["_row", "doc_id", "source", "size", "source_size", "target"]
    copy = F.when(F.col("position").isNotNull(), F.struct("place", "position"))
    by_document = in_training_order(counted.select(*document, F.explode_outer(positions).alias("position"))).groupBy(*document).agg(
        F.array_sort(F.collect_list(copy)).alias("_copies")
    )
    return by_document.select(*document[1:], F.col("_copies.position").alias("positions"), F.col("_copies.place").alias("places"))


def in_training_order(copies: DataFrame) -> DataFrame:
    """Adds ``place``: the number of each copy, from 0, when all are sorted by ``position``.

    The copies are sorted by ranges. Each range's first number comes from the sizes of those before it. Documents
    left out have no position and come last.
    """
    due = copies.orderBy(F.asc_nulls_last("position"), "doc_id", "source", "size", "_row")
    ordered = stored(due.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    ranges = ordered.groupBy("_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", "_first", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at") - F.col("_first")
    return ordered.join(F.broadcast(starts), "_range").select(*copies.columns, place.alias("place"))


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of the mix, one row for each copy, range-sorted by their places in the training order.

    ``doc_id`` must tell documents apart. The columns are those of ``docs``.
    """
    due = mixed.select("doc_id", F.explode("places").alias("_place"))
    return docs.join(due, "doc_id").orderBy("_place").select(*docs.columns)


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target, and when and at which places of the training order."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    taken = F.col("size") * F.size("positions")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "positions", "places"
    )
