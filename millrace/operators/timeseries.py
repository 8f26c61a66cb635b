"""Sensor time series: series, deltas, gaps, recording sessions and 5-second windows.

A series is all samples of one ``(user_id, activity)``. ``sessionize_by_series`` orders each whole
series in one task, which is right when series sizes are bounded. ``sessionize`` does not gather a
whole series into one task (one wearer can hold a large share of all samples): rows are partitioned
by series **and** a coarse time bucket, ordered within each bucket, and a small per-bucket table carries state across
bucket edges (the previous bucket's last sample, the last session start before it, the next gap
after it). That table has one row per series-hour, so its own windows are cheap, and joining it
back on ``(series, bucket)`` reuses the partitioning of the sample rows.

Timestamps are nanosecond ``BIGINT`` ticks; all arithmetic is integer (``div``), so the 1 ns
margin between a 100,000,000 ns step and a 100,000,001 ns gap is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The six activity names, exactly as recorded, and their classifier labels.
ACTIVITIES = ("Walking", "Jogging", "Sitting", "Standing", "Upstairs", "Downstairs")
LABELS = {"Walking": 0.0, "Jogging": 1.0, "Standing": 2.0, "Sitting": 3.0, "Upstairs": 4.0, "Downstairs": 5.0}

GAP_NS = 100_000_000  # consecutive samples further apart than this start a new session
WINDOW_NS = 5_000_000_000  # classifier window width
MIN_SERIES_SAMPLES = 100  # series with at most this many samples are not used
BUCKET_NS = 3_600_000_000_000  # time bucket for ordered work within a series: one hour

SERIES = ["user_id", "activity"]
WINDOW_KEY = ["user_id", "activity", "session_start", "window_idx"]


def label_of(activity: Column) -> Column:
    """Classifier label of an activity name; Walking is also the fallback."""
    cases = None
    for name, value in LABELS.items():
        cases = F.when(activity == name, F.lit(value)) if cases is None else cases.when(activity == name, F.lit(value))
    return cases.otherwise(F.lit(LABELS["Walking"]))


def series_rows(samples: DataFrame) -> DataFrame:
    """Samples of the six exact activity names with a timestamp; repeats kept."""
    return samples.where(F.col("activity").isin(*ACTIVITIES) & F.col("timestamp").isNotNull())


def series_bounds(samples: DataFrame) -> DataFrame:
    """First and last timestamp and row count of every (user_id, exact activity text) series."""
    rows = samples.where(F.col("activity").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(*SERIES).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("n_samples")
    )


def eligible_series(samples: DataFrame, min_samples: int = MIN_SERIES_SAMPLES) -> DataFrame:
    """Series of the six activities with strictly more than ``min_samples`` rows."""
    counts = series_rows(samples).groupBy(*SERIES).agg(F.count("*").alias("n_samples"))
    return counts.where(F.col("n_samples") > min_samples)


def series_slice(samples: DataFrame, user_id: int, activity: str, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """One series in time order, optionally within the open range (lower, upper)."""
    cond = (F.col("user_id") == user_id) & (F.col("activity") == activity) & F.col("timestamp").isNotNull()
    if lower is not None:
        cond = cond & (F.col("timestamp") > F.lit(lower))
    if upper is not None:
        cond = cond & (F.col("timestamp") < F.lit(upper))
    return samples.where(cond).select("timestamp", "acc_x", "acc_y", "acc_z").orderBy("timestamp")


def sessionize(rows: DataFrame, gap_ns: int = GAP_NS, bucket_ns: int = BUCKET_NS) -> DataFrame:
    """Annotate series rows with their place in the series and their recording session.

    Input: rows with ``user_id``, ``activity``, ``timestamp`` (non-NULL) and any other columns.
    Adds ``prev_timestamp`` (largest earlier timestamp in series order; NULL for the first row),
    ``is_gap`` (first row of a session), ``session_start``, ``session_end`` and ``series_n``
    (rows in the whole series). Ties share a timestamp; all but one of them get a delta of 0.
    """
    bkey = [*SERIES, "_bucket"]
    ts = F.col("timestamp")
    rows = rows.withColumn("_bucket", F.expr(f"(timestamp - pmod(timestamp, {bucket_ns})) div {bucket_ns}"))

    asc = Window.partitionBy(*bkey).orderBy("timestamp")
    # Peers included, so every row sharing a gap row's timestamp sees that gap.
    running = asc.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Strictly later timestamps of the same bucket, as a growing frame over descending time.
    later = Window.partitionBy(*bkey).orderBy(F.col("timestamp").desc()).rangeBetween(Window.unboundedPreceding, -1)

    gap_struct = F.struct(ts.alias("ts"), F.col("_lag").alias("prev"))
    stepped = (
        rows.withColumn("_lag", F.lag("timestamp").over(asc))
        .withColumn("_igap", F.col("_lag").isNotNull() & ((ts - F.col("_lag")) > F.lit(gap_ns)))
        .withColumn("_igap_ts", F.when(F.col("_igap"), ts))
        .withColumn("_run_gap", F.max("_igap_ts").over(running))
        .withColumn("_next_igap", F.min(F.when(F.col("_igap"), gap_struct)).over(later))
    )

    # The per-bucket table needs only series, bucket and time: Catalyst prunes this branch to
    # those three columns, so its pass over the rows is narrow.
    stats = stepped.groupBy(*bkey).agg(
        F.min("timestamp").alias("_bmin"),
        F.max("timestamp").alias("_bmax"),
        F.count("*").alias("_n"),
        F.max("_igap_ts").alias("_last_igap"),
        F.min(F.when(F.col("_igap"), gap_struct)).alias("_first_igap"),
    )
    series = Window.partitionBy(*SERIES)
    by_bucket = series.orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    after = series.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    head_gap = F.struct(F.col("_bmin").alias("ts"), F.col("_prev_bmax").alias("prev"))
    info = (
        stats.withColumn("_prev_bmax", F.lag("_bmax").over(by_bucket))
        .withColumn("_head_gap", F.col("_prev_bmax").isNull() | ((F.col("_bmin") - F.col("_prev_bmax")) > F.lit(gap_ns)))
        .withColumn("_first_gap", F.coalesce(F.when(F.col("_head_gap"), head_gap), F.col("_first_igap")))
        .withColumn("_last_gap", F.coalesce(F.col("_last_igap"), F.when(F.col("_head_gap"), F.col("_bmin"))))
        .withColumn("_carried_start", F.max("_last_gap").over(before))
        .withColumn("_next_gap_after", F.min("_first_gap").over(after))
        .withColumn("_series_max", F.max("_bmax").over(series))
        .withColumn("series_n", F.sum("_n").over(series))
        .select(*bkey, "_bmin", "_prev_bmax", "_head_gap", "_carried_start", "_next_gap_after", "_series_max", "series_n")
    )

    joined = stepped.join(info, on=bkey, how="inner")
    next_gap = F.coalesce(F.col("_next_igap"), F.col("_next_gap_after"))
    out = joined.select(
        *[c for c in rows.columns if c != "_bucket"],
        F.coalesce(F.col("_lag"), F.col("_prev_bmax")).alias("prev_timestamp"),
        F.when(F.col("_lag").isNull(), F.col("_head_gap")).otherwise(F.col("_igap")).alias("is_gap"),
        F.greatest(F.col("_run_gap"), F.when(F.col("_head_gap"), F.col("_bmin")), F.col("_carried_start")).alias("session_start"),
        F.coalesce(next_gap.getField("prev"), F.col("_series_max")).alias("session_end"),
        "series_n",
    )
    return out


def sessionize_by_series(rows: DataFrame, gap_ns: int = GAP_NS) -> DataFrame:
    """The same annotation as ``sessionize``, ordering each whole series in one task.

    One exchange by series, then windows over it: fewer stages than the bucketed plan, but the
    largest task holds the largest series, so use it only when series sizes are known to be bounded.
    """
    ts = F.col("timestamp")
    by_series = Window.partitionBy(*SERIES)
    ordered = by_series.orderBy("timestamp")
    stepped = rows.withColumn("prev_timestamp", F.lag("timestamp").over(ordered)).withColumn(
        "is_gap", F.col("prev_timestamp").isNull() | ((ts - F.col("prev_timestamp")) > F.lit(gap_ns))
    )
    started = stepped.withColumn(
        "session_start",
        F.max(F.when(F.col("is_gap"), ts)).over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    ).withColumn("series_n", F.count("*").over(by_series))
    ended = started.withColumn("session_end", F.max("timestamp").over(Window.partitionBy(*SERIES, "session_start")))
    return ended.select(*rows.columns, "prev_timestamp", "is_gap", "session_start", "session_end", "series_n")


def sample_deltas(sessioned: DataFrame) -> DataFrame:
    """(timestamp, previous timestamp, difference) for every row but the first of its series."""
    return sessioned.where(F.col("prev_timestamp").isNotNull()).select(
        *SERIES, "timestamp", "prev_timestamp", (F.col("timestamp") - F.col("prev_timestamp")).alias("delta")
    )


def recording_gaps(sessioned: DataFrame) -> DataFrame:
    """Consecutive sample pairs more than the gap apart."""
    return sessioned.where(F.col("is_gap") & F.col("prev_timestamp").isNotNull()).select(*SERIES, "prev_timestamp", "timestamp")


def recording_sessions(sessioned: DataFrame, window_ns: int = WINDOW_NS) -> DataFrame:
    """One row per session: start, end, rows and the number of whole windows."""
    sessions = sessioned.groupBy(*SERIES, "session_start", "session_end").agg(F.count("*").alias("n_samples"))
    return sessions.select(
        *SERIES,
        "session_start",
        "session_end",
        "n_samples",
        F.expr(f"(session_end - session_start) div {window_ns}").alias("window_count"),
    )


def windowed_samples(sessioned: DataFrame, min_samples: int = MIN_SERIES_SAMPLES, window_ns: int = WINDOW_NS) -> DataFrame:
    """Rows of eligible series placed in whole windows [start + wW, start + (w+1)W) of their session.

    Rows after the last whole window of a session belong to no window and are dropped.
    """
    w_idx = F.expr(f"(timestamp - session_start) div {window_ns}")
    n_windows = F.expr(f"(session_end - session_start) div {window_ns}")
    return (
        sessioned.where(F.col("series_n") > min_samples)
        .withColumn("window_idx", w_idx)
        .where(F.col("window_idx") < n_windows)
        .withColumn("window_start", F.col("session_start") + F.col("window_idx") * F.lit(window_ns))
    )


def session_windows(windowed: DataFrame) -> DataFrame:
    """Non-empty windows with their start and row count."""
    return windowed.groupBy(*WINDOW_KEY, "window_start").agg(F.count("*").alias("n_samples")).select(
        *WINDOW_KEY[:3], "window_idx", "window_start", "n_samples"
    )


def legacy_windowed_samples(sessioned: DataFrame, min_samples: int = MIN_SERIES_SAMPLES, window_ns: int = WINDOW_NS) -> DataFrame:
    """Rows assigned to the legacy end-anchored windows.

    For a session with n = (end - start) div W >= 1, window w in 0..n-1 is the open range
    (end + (w-1)W, end + wW); it takes rows of the same series from any session, so a row can fall
    in several windows and a row on an edge in none. Each window touches at most two W-aligned
    buckets, so the range match is an equi-join on (series, ts div W) plus a range filter.
    """
    eligible = sessioned.where(F.col("series_n") > min_samples)
    sessions = (
        eligible.groupBy(*SERIES, "session_start", "session_end").agg(F.count("*").alias("_rows"))
        .withColumn("_n", F.expr(f"(session_end - session_start) div {window_ns}"))
        .where(F.col("_n") >= 1)
    )
    windows = (
        sessions.withColumn("window_idx", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
        .withColumn("_lo", F.col("session_end") + (F.col("window_idx") - 1) * F.lit(window_ns))
        .withColumn("_hi", F.col("session_end") + F.col("window_idx") * F.lit(window_ns))
        .withColumn(
            "_k",
            F.explode(
                F.sequence(
                    F.expr(f"(_lo + 1 - pmod(_lo + 1, {window_ns})) div {window_ns}"),
                    F.expr(f"(_hi - 1 - pmod(_hi - 1, {window_ns})) div {window_ns}"),
                )
            ),
        )
        .select(*SERIES, "session_start", "window_idx", "_lo", "_hi", "_k")
    )
    samples = eligible.select(
        *SERIES, "timestamp", "acc_x", "acc_y", "acc_z",
        F.expr(f"(timestamp - pmod(timestamp, {window_ns})) div {window_ns}").alias("_k"),
    )
    matched = samples.join(windows, on=[*SERIES, "_k"], how="inner").where(
        (F.col("timestamp") > F.col("_lo")) & (F.col("timestamp") < F.col("_hi"))
    )
    return matched.select(*SERIES, "session_start", "window_idx", "timestamp", "acc_x", "acc_y", "acc_z")


def legacy_session_windows(legacy_windowed: DataFrame) -> DataFrame:
    return legacy_windowed.groupBy(*WINDOW_KEY).agg(F.count("*").alias("n_samples"))
