"""Sensor series, sessions, windows and features against DuckDB, plus hand-built boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from millrace.operators import features as feat
from millrace.operators import timeseries as tsr
from millrace.plans import sensors as plans
from millrace.sources.schemas import SENSOR_SAMPLE

from oracle import assert_same_rows

CASES = [
    (plans.series_bounds, plans.SERIES_BOUNDS_SQL),
    (plans.eligible_series, plans.ELIGIBLE_SERIES_SQL),
    (plans.series_slice, plans.SERIES_SLICE_SQL),
    (plans.sensor_samples_validate, plans.SENSOR_SAMPLES_VALIDATE_SQL),
    (plans.sample_deltas, plans.SAMPLE_DELTAS_SQL),
    (plans.recording_gaps, plans.RECORDING_GAPS_SQL),
    (plans.recording_sessions, plans.RECORDING_SESSIONS_SQL),
    (plans.session_windows, plans.SESSION_WINDOWS_SQL),
    (plans.session_windows_legacy, plans.SESSION_WINDOWS_LEGACY_SQL),
    (plans.peak_samples, plans.PEAK_SAMPLES_SQL),
    (plans.peak_samples_legacy, plans.PEAK_SAMPLES_LEGACY_SQL),
    (plans.activity_features, plans.ACTIVITY_FEATURES_SQL),
    (plans.window_feature_drift, plans.WINDOW_FEATURE_DRIFT_SQL),
    (plans.activity_features_legacy, plans.ACTIVITY_FEATURES_LEGACY_SQL),
    (plans.peak_interval, plans.PEAK_INTERVAL_SQL),
    (plans.axis_mean, plans.AXIS_MEAN_SQL),
    (plans.axis_variance, plans.AXIS_VARIANCE_SQL),
    (plans.axis_mean_abs_dev, plans.AXIS_MEAN_ABS_DEV_SQL),
    (plans.mean_resultant, plans.MEAN_RESULTANT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql, allow_empty=True)


def test_small_buckets_change_nothing(spark, sf001):
    """Sessions do not depend on the time bucket used to spread a series over tasks."""
    rows = tsr.series_rows(plans.samples(spark, sf001))
    cols = ["user_id", "activity", "timestamp", "prev_timestamp", "session_start", "session_end", "series_n"]
    wide = tsr.sessionize(rows).select(*cols)
    narrow = tsr.sessionize(rows, bucket_ns=7_000_000_000).select(*cols)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_both_plans_agree(spark, sf001, data_root):
    """Ordering whole series and ordering hour buckets give the same annotation, ties included."""
    cols = ["user_id", "activity", "timestamp", "prev_timestamp", "is_gap", "session_start", "session_end", "series_n"]
    for wh in (sf001, f"{data_root}/odd"):
        rows = tsr.series_rows(plans.samples(spark, wh))
        whole = tsr.sessionize_by_series(rows).select(*cols)
        bucketed = tsr.sessionize(rows).select(*cols)
        assert whole.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(whole).count() == 0
    job = plans.sessioned(spark, sf001)
    assert "_bucket" in job._jdf.queryExecution().optimizedPlan().toString()


def test_series_slice_is_ordered(spark, sf001):
    ts = [r.timestamp for r in plans.series_slice(spark, sf001).collect()]
    assert ts and ts == sorted(ts)


def _series(spark, stamps, activity="Walking", ys=None):
    rows = [Row(user_id=1, activity=activity, timestamp=t, acc_x=1.0, acc_y=(ys[i] if ys else 1.0), acc_z=1.0)
            for i, t in enumerate(stamps)]
    return spark.createDataFrame(rows, SENSOR_SAMPLE)


def test_gap_boundary(spark):
    step = 50_000_000
    stamps = [i * step for i in range(10)]
    stamps += [stamps[-1] + 100_000_000, stamps[-1] + 200_000_001]  # equal to the gap: same session; above: new
    sessions = tsr.recording_sessions(tsr.sessionize(tsr.series_rows(_series(spark, stamps)))).collect()
    assert sorted((s.session_start, s.n_samples) for s in sessions) == [(0, 11), (stamps[-1], 1)]


def test_eligibility_boundary(spark):
    hundred = _series(spark, [i * 50_000_000 for i in range(100)], "Walking")
    one_more = _series(spark, [i * 50_000_000 for i in range(101)], "Jogging")
    got = {r.activity for r in tsr.eligible_series(hundred.unionByName(one_more)).collect()}
    assert got == {"Jogging"}


def test_window_counts(spark):
    """Sessions of 4.99 s give no window and of 9.99 s one; an edge sample goes to the later window."""
    short = [i * 10_000_000 for i in range(500)]                  # 0 .. 4.99 s
    long_start = 100_000_000_000
    long = [long_start + i * 10_000_000 for i in range(1000)]     # 0 .. 9.99 s, includes the 5 s edge
    df = _series(spark, short + long)
    sessions = {r.session_start: r.window_count for r in tsr.recording_sessions(tsr.sessionize(tsr.series_rows(df))).collect()}
    assert sessions == {0: 0, long_start: 1}
    windows = tsr.session_windows(tsr.windowed_samples(tsr.sessionize(tsr.series_rows(df)))).collect()
    assert [(w.session_start, w.window_idx, w.n_samples) for w in windows] == [(long_start, 0, 500)]


def test_peak_interval_and_variance(spark):
    base = 10_000_000_000
    stamps = [base + i * 50_000_000 for i in range(101)]  # one session of 5 s: one window of 100 rows
    ys = [0.0] * 101
    for t in (0, 1_000_000_000, 3_000_000_000):
        ys[t // 50_000_000] = 10.0                        # peaks at 0, 1 and 3 s
    df = _series(spark, stamps, ys=ys)
    windowed = tsr.windowed_samples(tsr.sessionize(tsr.series_rows(df)))
    (row,) = feat.window_features(windowed).collect()
    assert row.peak_interval == pytest.approx(1.5e9)
    assert row.var_x == 0.0
    legacy = feat.window_features(tsr.legacy_windowed_samples(tsr.sessionize(tsr.series_rows(df))), legacy=True).collect()
    assert all(r.peak_interval == 0.0 for r in legacy)


def test_single_value_variance_is_zero(spark):
    stamps = [i * 50_000_000 for i in range(101)]
    rows = [Row(user_id=2, activity="Sitting", timestamp=t, acc_x=(5.0 if i == 3 else None), acc_y=1.0, acc_z=None)
            for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rows, SENSOR_SAMPLE)
    (row,) = feat.window_features(tsr.windowed_samples(tsr.sessionize(tsr.series_rows(df)))).collect()
    assert row.var_x == 0.0 and row.var_z is None and row.resultant is None and row.label == 3.0
