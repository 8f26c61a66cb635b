"""Keyed tables and exports against DuckDB, plus the small export examples."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from millrace.operators import tables as tbl
from millrace.operators.timeseries import ACTIVITIES
from millrace.plans import tables as plans

from oracle import assert_same_rows

CASES = [
    (plans.keyed_table_scan, plans.KEYED_TABLE_SCAN_SQL),
    (plans.keyed_table_upsert, plans.KEYED_TABLE_UPSERT_SQL),
    (plans.partition_keys_distinct, plans.PARTITION_KEYS_DISTINCT_SQL),
    (plans.export_report, plans.EXPORT_REPORT_SQL),
    (plans.export_table_text, plans.EXPORT_TABLE_TEXT_SQL),
    (plans.export_partitioned, plans.EXPORT_PARTITIONED_SQL),
    (plans.wide_partition_generate, plans.WIDE_PARTITION_GENERATE_SQL),
    (plans.document_index_io, plans.DOCUMENT_INDEX_IO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[1], CASES[5]], ids=["scan", "upsert", "partitioned"])
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_upsert_is_order_free(spark, sf001, scratch):
    """Applying the writes twice, in another batch, leaves the same table."""
    from millrace.sources.batch_store import KeyedTable
    from millrace.sources.schemas import EVENTS
    from millrace.sources.tables import read_table

    events = read_table(spark, sf001, "events")
    table = KeyedTable(f"{scratch}/twice", key=["user_id", "event_type"], version=["event_id", "ts", "value", "props"])
    table.upsert(events.orderBy("event_id"), batch_id=0)
    table.upsert(events.orderBy(events.event_id.desc()), batch_id=1)
    table.upsert(events, batch_id=1)  # a replayed batch is a no-op
    once = plans.keyed_table_upsert(spark, sf001)
    twice = table.read(spark, EVENTS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_simple_table_export(spark):
    rows = spark.createDataFrame([Row(id="key01", value="value01"), Row(id="key02", value="value02")])
    lines = sorted(r.line for r in tbl.export_lines(rows).collect())
    assert lines == ["{id: key01, value: value01}", "{id: key02, value: value02}"]


def test_composite_key_export(spark, scratch):
    rows = spark.createDataFrame([
        Row(id="id01", name="name01", clkey="clkey0111", data="data0111"),
        Row(id="id01", name="name01", clkey="clkey0112", data="data0112"),
        Row(id="id01", name="name02", clkey="clkey012", data="data012"),
    ])
    out = f"{scratch}/composite"
    dirs, written = plans.export_partitions(rows, ["id", "name"], out)
    assert written
    assert {(r.dir, r.n_rows) for r in dirs.collect()} == {("id01-name01", 2), ("id01-name02", 1)}
    back = spark.read.text(f"{out}/data").collect()
    first = sorted(r.value for r in spark.read.text(f"{out}/data/dir=id01-name01").collect())
    assert len(back) == 3 and first[0] == "{id: id01, name: name01, clkey: clkey0111, data: data0111}"


def test_colliding_keys_write_nothing(spark, scratch):
    rows = spark.createDataFrame([Row(id="1.5", name="a", v=1), Row(id="15", name="a", v=2)])
    out = f"{scratch}/collide"
    dirs, written = plans.export_partitions(rows, ["id", "name"], out)
    assert not written and all(r.collides for r in dirs.collect())
    import os
    assert not os.path.exists(f"{out}/data")


def test_double_rendering(spark):
    from pyspark.sql import functions as F
    from millrace.functions.text import render_double
    vals = [10.0, -0.51, 12345678.0, 0.1 + 0.2, 1e-5]
    got = [r.s for r in spark.createDataFrame([(v,) for v in vals], "d double").select(render_double(F.col("d")).alias("s")).collect()]
    assert got == ["10.0", "-0.51", "12345678.0", "0.30000000000000004", "0.00001"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sensor_export_keeps_the_last_write(spark, data_root, scratch, tables):
    rows, last = pq.read_table(f"{data_root}/{tables}/accel_samples.parquet").to_pylist(), {}
    rank = lambda r: (r["batch_ms"], *[(r[c] is not None, r[c] or 0.0) for c in ("acc_x", "acc_y", "acc_z")])
    known = [r for r in rows if r["activity"] in ACTIVITIES]
    for r in sorted(known, key=rank):
        last[r["user_id"], r["activity"], r["timestamp"]] = r
    text = lambda v: "null" if v is None else format(Decimal(repr(v)), "f") if isinstance(v, float) else str(v)
    names = ("user_id", "activity", "timestamp", "acc_x", "acc_y", "acc_z", "batch_ms")
    want = sorted((f"{u}-{a}", "{" + ", ".join(f"{n}: {text(r[n])}" for n in names) + "}") for (u, a, _), r in last.items())
    out = f"{scratch}/sensor-export-{tables}"
    assert sorted(map(tuple, plans.sensor_table_export(spark, f"{data_root}/{tables}", out).collect())) == want
    assert spark.read.parquet(f"{out}/quarantine").count() == len(rows) - len(known)
    assert spark.read.json(f"{out}/report").count() == 1
