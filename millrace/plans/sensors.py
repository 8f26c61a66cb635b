"""Sensor jobs over a warehouse folder holding the ``accel_samples`` table.

The table is read with its declared schema and only the needed columns, so the Parquet scan
prunes ``batch_ms`` and pushes the activity and timestamp filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import features as feat
from millrace.operators import timeseries as tsr
from millrace.session import fresh_dir
from millrace.sources import files
from millrace.sources.schemas import SENSOR_SAMPLE
from millrace.sources.tables import read_table

SAMPLE_COLUMNS = ["user_id", "activity", "timestamp", "acc_x", "acc_y", "acc_z"]


def samples(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "accel_samples").select(*SAMPLE_COLUMNS)


def sessioned(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.sessionize(tsr.series_rows(samples(spark, warehouse)))


def windowed(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.windowed_samples(sessioned(spark, warehouse))


def legacy_windowed(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.legacy_windowed_samples(sessioned(spark, warehouse))


def validation_rules():
    """Rules a sample must pass, in order, with the quarantine reason for the first one it fails."""
    return [
        ("bad_activity", F.coalesce(F.col("activity").isin(*tsr.ACTIVITIES), F.lit(False))),
        ("null_timestamp", F.col("timestamp").isNotNull()),
        ("null_axis", F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull() & F.col("acc_z").isNotNull()),
    ]


def validate_samples(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct samples, quarantined distinct samples with the first failing rule)."""
    reason = None
    for name, ok in validation_rules():
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    tagged = raw.select(*SAMPLE_COLUMNS).withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    quarantine = tagged.where(F.col("reason").isNotNull()).distinct()
    return valid, quarantine


def run_sensor_samples_validate(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Write valid samples and the quarantine as tables; return the valid table."""
    out = (output or fresh_dir(spark, "sensor_samples_validate")).rstrip("/")
    valid, quarantine = validate_samples(read_table(spark, warehouse, "accel_samples"))
    valid.write.parquet(files.as_uri(f"{out}/samples"))
    quarantine.write.parquet(files.as_uri(f"{out}/quarantine"))
    return spark.read.schema(SENSOR_SAMPLE).parquet(files.as_uri(f"{out}/samples"))


def sensor_samples_validate(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_sensor_samples_validate(spark, warehouse)


def series_slice(spark: SparkSession, warehouse: str, user_id: int = 1, activity: str = "Walking",
                 lower: int | None = None, upper: int | None = None) -> DataFrame:
    return tsr.series_slice(samples(spark, warehouse), user_id, activity, lower, upper)


def eligible_series(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.eligible_series(samples(spark, warehouse))


def series_bounds(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.series_bounds(samples(spark, warehouse))


def sample_deltas(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.sample_deltas(sessioned(spark, warehouse))


def recording_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.recording_gaps(sessioned(spark, warehouse))


def recording_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.recording_sessions(sessioned(spark, warehouse))


def session_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.session_windows(windowed(spark, warehouse))


def session_windows_legacy(spark: SparkSession, warehouse: str) -> DataFrame:
    return tsr.legacy_session_windows(legacy_windowed(spark, warehouse))


def peak_samples(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.peak_samples(windowed(spark, warehouse))


def peak_samples_legacy(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.peak_samples_legacy(legacy_windowed(spark, warehouse))


def activity_features(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.window_features(windowed(spark, warehouse))


def unlabelled_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Window features of each wearer's whole recording, whatever activity the samples are labelled with."""
    rows = samples(spark, warehouse).where(F.col("timestamp").isNotNull()).withColumn("activity", F.lit("unknown"))
    return feat.window_features(tsr.windowed_samples(tsr.sessionize(rows)))


def window_feature_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """How each wearer's features change between recordings of one activity: a sign of a moved sensor."""
    return feat.session_drift(activity_features(spark, warehouse))


def activity_features_legacy(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.window_features(legacy_windowed(spark, warehouse), legacy=True)


def peak_interval(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.single_feature(activity_features(spark, warehouse), ["peak_interval"])


def axis_mean(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.single_feature(activity_features(spark, warehouse), ["mean_x", "mean_y", "mean_z"])


def axis_variance(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.single_feature(activity_features(spark, warehouse), ["var_x", "var_y", "var_z"])


def axis_mean_abs_dev(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.single_feature(activity_features(spark, warehouse), ["mad_x", "mad_y", "mad_z"])


def mean_resultant(spark: SparkSession, warehouse: str) -> DataFrame:
    return feat.single_feature(activity_features(spark, warehouse), ["resultant"])


# DuckDB statements stating what the jobs above return. They order whole series with plain
# window functions, an independent check of the bucketed ordering used by the jobs.
_SIX = "('Walking', 'Jogging', 'Sitting', 'Standing', 'Upstairs', 'Downstairs')"

_SESSIONED_SQL = f"""
WITH r AS (
  SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z FROM accel_samples
  WHERE activity IN {_SIX} AND timestamp IS NOT NULL
), l AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY user_id, activity ORDER BY timestamp) AS prev_timestamp,
         count(*) OVER (PARTITION BY user_id, activity) AS series_n
  FROM r
), g AS (
  SELECT *, (prev_timestamp IS NULL OR timestamp - prev_timestamp > 100000000) AS is_gap FROM l
), s AS (
  SELECT *, max(CASE WHEN is_gap THEN timestamp END) OVER (
           PARTITION BY user_id, activity ORDER BY timestamp
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM g
)
SELECT *, max(timestamp) OVER (PARTITION BY user_id, activity, session_start) AS session_end FROM s
"""

_WINDOWED_SQL = f"""
SELECT *, session_start + window_idx * 5000000000 AS window_start FROM (
  SELECT *, (timestamp - session_start) // 5000000000 AS window_idx FROM ({_SESSIONED_SQL}) x
  WHERE series_n > 100
) y WHERE window_idx < (session_end - session_start) // 5000000000
"""

_LEGACY_WINDOWED_SQL = f"""
WITH e AS (SELECT * FROM ({_SESSIONED_SQL}) x WHERE series_n > 100),
sessions AS (
  SELECT DISTINCT user_id, activity, session_start, session_end,
         (session_end - session_start) // 5000000000 AS n FROM e
), windows AS (
  SELECT user_id, activity, session_start, w AS window_idx,
         session_end + (w - 1) * 5000000000 AS lo, session_end + w * 5000000000 AS hi
  FROM sessions, range(0, n) t(w) WHERE n >= 1
)
SELECT w.user_id, w.activity, w.session_start, w.window_idx, e.timestamp, e.acc_x, e.acc_y, e.acc_z
FROM windows w JOIN e ON e.user_id = w.user_id AND e.activity = w.activity
 AND e.timestamp > w.lo AND e.timestamp < w.hi
"""

SERIES_BOUNDS_SQL = """
SELECT user_id, activity, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_samples
FROM accel_samples WHERE activity IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, activity
"""

ELIGIBLE_SERIES_SQL = f"""
SELECT user_id, activity, count(*) AS n_samples FROM accel_samples
WHERE activity IN {_SIX} AND timestamp IS NOT NULL GROUP BY user_id, activity HAVING count(*) > 100
"""

SERIES_SLICE_SQL = """
SELECT timestamp, acc_x, acc_y, acc_z FROM accel_samples
WHERE user_id = 1 AND activity = 'Walking' AND timestamp IS NOT NULL
"""

SENSOR_SAMPLES_VALIDATE_SQL = f"""
SELECT DISTINCT user_id, activity, timestamp, acc_x, acc_y, acc_z FROM accel_samples
WHERE activity IN {_SIX} AND timestamp IS NOT NULL
  AND acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL
"""

SAMPLE_DELTAS_SQL = f"""
SELECT user_id, activity, timestamp, prev_timestamp, timestamp - prev_timestamp AS delta
FROM ({_SESSIONED_SQL}) s WHERE prev_timestamp IS NOT NULL
"""

RECORDING_GAPS_SQL = f"""
SELECT user_id, activity, prev_timestamp, timestamp FROM ({_SESSIONED_SQL}) s
WHERE prev_timestamp IS NOT NULL AND is_gap
"""

RECORDING_SESSIONS_SQL = f"""
SELECT user_id, activity, session_start, session_end, count(*) AS n_samples,
       (session_end - session_start) // 5000000000 AS window_count
FROM ({_SESSIONED_SQL}) s GROUP BY user_id, activity, session_start, session_end
"""

SESSION_WINDOWS_SQL = f"""
SELECT user_id, activity, session_start, window_idx, window_start, count(*) AS n_samples
FROM ({_WINDOWED_SQL}) w GROUP BY user_id, activity, session_start, window_idx, window_start
"""

SESSION_WINDOWS_LEGACY_SQL = f"""
SELECT user_id, activity, session_start, window_idx, count(*) AS n_samples
FROM ({_LEGACY_WINDOWED_SQL}) w GROUP BY user_id, activity, session_start, window_idx
"""


def _peaks_sql(windowed_sql: str, y: str) -> str:
    return f"""
SELECT user_id, activity, session_start, window_idx, timestamp, y AS acc_y FROM (
  SELECT *, max(y) OVER (PARTITION BY user_id, activity, session_start, window_idx) AS ymax
  FROM (SELECT *, {y} AS y FROM ({windowed_sql}) a) b
) c WHERE y > 0.9 * ymax
"""


PEAK_SAMPLES_SQL = _peaks_sql(_WINDOWED_SQL, "acc_y")
PEAK_SAMPLES_LEGACY_SQL = _peaks_sql(_LEGACY_WINDOWED_SQL, "sign(acc_y) * floor(abs(acc_y))")


def _features_sql(windowed_sql: str, legacy: bool) -> str:
    peak = "0.0" if legacy else (
        "CASE WHEN count(DISTINCT CASE WHEN acc_y > 0.9 * ymax THEN timestamp END) >= 2 THEN "
        "CAST(max(CASE WHEN acc_y > 0.9 * ymax THEN timestamp END) - min(CASE WHEN acc_y > 0.9 * ymax THEN timestamp END) AS DOUBLE)"
        " / (count(DISTINCT CASE WHEN acc_y > 0.9 * ymax THEN timestamp END) - 1) ELSE 0.0 END"
    )
    var = "CASE WHEN count({c}) = 1 THEN 0.0 ELSE var_samp({c}) END"
    return f"""
SELECT user_id, activity, session_start, window_idx,
  CASE activity WHEN 'Jogging' THEN 1.0 WHEN 'Standing' THEN 2.0 WHEN 'Sitting' THEN 3.0
                WHEN 'Upstairs' THEN 4.0 WHEN 'Downstairs' THEN 5.0 ELSE 0.0 END AS label,
  avg(acc_x) AS mean_x, avg(acc_y) AS mean_y, avg(acc_z) AS mean_z,
  {var.format(c='acc_x')} AS var_x, {var.format(c='acc_y')} AS var_y, {var.format(c='acc_z')} AS var_z,
  avg(abs(acc_x - mx)) AS mad_x, avg(abs(acc_y - my)) AS mad_y, avg(abs(acc_z - mz)) AS mad_z,
  avg(CASE WHEN acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL
      THEN sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) END) AS resultant,
  {peak} AS peak_interval
FROM (
  SELECT *, avg(acc_x) OVER k AS mx, avg(acc_y) OVER k AS my, avg(acc_z) OVER k AS mz, max(acc_y) OVER k AS ymax
  FROM ({windowed_sql}) w
  WINDOW k AS (PARTITION BY user_id, activity, session_start, window_idx)
) f
GROUP BY user_id, activity, session_start, window_idx
"""


ACTIVITY_FEATURES_SQL = _features_sql(_WINDOWED_SQL, legacy=False)
ACTIVITY_FEATURES_LEGACY_SQL = _features_sql(_LEGACY_WINDOWED_SQL, legacy=True)
_KEY = "user_id, activity, session_start, window_idx"
PEAK_INTERVAL_SQL = f"SELECT {_KEY}, peak_interval FROM ({ACTIVITY_FEATURES_SQL}) f"
AXIS_MEAN_SQL = f"SELECT {_KEY}, mean_x, mean_y, mean_z FROM ({ACTIVITY_FEATURES_SQL}) f"
AXIS_VARIANCE_SQL = f"SELECT {_KEY}, var_x, var_y, var_z FROM ({ACTIVITY_FEATURES_SQL}) f"
AXIS_MEAN_ABS_DEV_SQL = f"SELECT {_KEY}, mad_x, mad_y, mad_z FROM ({ACTIVITY_FEATURES_SQL}) f"
MEAN_RESULTANT_SQL = f"SELECT {_KEY}, resultant FROM ({ACTIVITY_FEATURES_SQL}) f"

WINDOW_FEATURE_DRIFT_SQL = f"""
WITH s AS (
  SELECT user_id, activity, session_start, {", ".join(f"avg({f}) AS {f}" for f in feat.FEATURES)}
  FROM ({ACTIVITY_FEATURES_SQL}) f GROUP BY user_id, activity, session_start
)
SELECT user_id, activity, session_start, lag(session_start) OVER w AS prev_session_start,
       {", ".join(f"{f} - lag({f}) OVER w AS d_{f}" for f in feat.FEATURES)}
FROM s WINDOW w AS (PARTITION BY user_id, activity ORDER BY session_start) QUALIFY prev_session_start IS NOT NULL
"""
