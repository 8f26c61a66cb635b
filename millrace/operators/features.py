"""Window features for activity classification.

All eleven features come from one aggregation per window. Rows are hash-partitioned once by the
window key; the window mean (needed for the mean absolute deviation) and the window's largest y
(needed for peaks) are partition-level window functions over that same partitioning, and the
final ``groupBy`` reuses it, so no further shuffle of sample rows happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.timeseries import SERIES, WINDOW_KEY, label_of

FEATURES = [
    "mean_x", "mean_y", "mean_z",
    "var_x", "var_y", "var_z",
    "mad_x", "mad_y", "mad_z",
    "resultant", "peak_interval",
]
PEAK_SHARE = 0.9  # a peak is above this share of the window's largest y
AXES = ("x", "y", "z")


def _variance(c: Column) -> Column:
    """Sample variance; 0.0 for one value, NULL for none."""
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.var_samp(c))


def _with_window_stats(windowed: DataFrame, y: Column) -> DataFrame:
    win = Window.partitionBy(*WINDOW_KEY)
    out = windowed
    for a in AXES:
        out = out.withColumn(f"_m{a}", F.avg(f"acc_{a}").over(win))
    return out.withColumn("_y", y).withColumn("_ymax", F.max("_y").over(win))


def _peak(df: DataFrame) -> Column:
    return F.col("_y") > F.lit(PEAK_SHARE) * F.col("_ymax")


def peak_samples(windowed: DataFrame) -> DataFrame:
    """Samples whose y is strictly above 0.9 x the window's largest non-NULL y."""
    stats = _with_window_stats(windowed, F.col("acc_y"))
    return stats.where(_peak(stats)).select(*WINDOW_KEY, "timestamp", F.col("acc_y"))


def truncated_y() -> Column:
    """y truncated toward zero to a whole number, as a double (no overflow for large glitches)."""
    return F.signum("acc_y") * F.floor(F.abs("acc_y"))


def peak_samples_legacy(legacy_windowed: DataFrame) -> DataFrame:
    """Legacy peaks: y truncated to an integer before the comparison."""
    stats = _with_window_stats(legacy_windowed, truncated_y())
    return stats.where(_peak(stats)).select(*WINDOW_KEY, "timestamp", F.col("_y").alias("acc_y"))


def window_features(windowed: DataFrame, legacy: bool = False) -> DataFrame:
    """One row per window: label and the eleven features.

    ``legacy=True`` reports the peak feature as 0.0, as the legacy feature table does.
    """
    stats = _with_window_stats(windowed, truncated_y() if legacy else F.col("acc_y"))
    peak_ts = F.when(_peak(stats), F.col("timestamp"))
    k = F.count_distinct(peak_ts)
    interval = F.when(k >= 2, (F.max(peak_ts) - F.min(peak_ts)).cast("double") / (k - 1)).otherwise(F.lit(0.0))
    resultant = F.when(
        F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull() & F.col("acc_z").isNotNull(),
        F.sqrt(F.col("acc_x") ** 2 + F.col("acc_y") ** 2 + F.col("acc_z") ** 2),
    )
    aggs = [F.avg(f"acc_{a}").alias(f"mean_{a}") for a in AXES]
    aggs += [_variance(F.col(f"acc_{a}")).alias(f"var_{a}") for a in AXES]
    aggs += [F.avg(F.abs(F.col(f"acc_{a}") - F.col(f"_m{a}"))).alias(f"mad_{a}") for a in AXES]
    aggs += [F.avg(resultant).alias("resultant")]
    aggs += [F.lit(0.0).alias("peak_interval") if legacy else interval.alias("peak_interval")]
    feats = stats.groupBy(*WINDOW_KEY).agg(*aggs)
    return feats.select(*WINDOW_KEY, label_of(F.col("activity")).alias("label"), *FEATURES)


def session_drift(features: DataFrame) -> DataFrame:
    """Change of each feature's session mean from one recording session with windows to the next.

    NULL features don't count towards a mean; a change is NULL if either session has no mean. The first
    session of a series has no row.
    """
    sessions = features.groupBy(*SERIES, "session_start").agg(*[F.avg(f).alias(f) for f in FEATURES])
    ordered = Window.partitionBy(*SERIES).orderBy("session_start")
    changes = [(F.col(f) - F.lag(f).over(ordered)).alias(f"d_{f}") for f in FEATURES]
    before = F.lag("session_start").over(ordered).alias("prev_session_start")
    return sessions.select(*SERIES, "session_start", before, *changes).where(F.col("prev_session_start").isNotNull())


def single_feature(features: DataFrame, names: list[str]) -> DataFrame:
    return features.select(*WINDOW_KEY, *names)
