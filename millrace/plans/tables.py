"""Keyed-table jobs: current state, upserts, partition keys, exports with reports, document I/O.

The keyed table and the search index are reached through file stand-ins (``KeyedTable``,
``DocumentIndex``) with the semantics of the real stores: writes are upserts by primary key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import tables as tbl
from millrace.operators.timeseries import ACTIVITIES
from millrace.session import fresh_dir
from millrace.sources import files
from millrace.sources.batch_store import DocumentIndex, KeyedTable
from millrace.sources.schemas import EVENTS, KEYED_ROWS
from millrace.sources.tables import read_table

STORE_KEYSPACE = "store"
STORE_TABLE = "keyed_rows"
KEYED_ROWS_KEY = ["id", "name", "clkey"]
KEYED_ROWS_ORDER = ["version", "written_at", "data"]  # last write wins: version, then time, then data


def keyed_table_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """The keyed table as it stands after all writes: one row per (id, name, clkey)."""
    writes = read_table(spark, warehouse, "keyed_rows")
    return tbl.current_rows(writes, KEYED_ROWS_KEY, KEYED_ROWS_ORDER)


def run_keyed_table_upsert(spark: SparkSession, warehouse: str, table_path: str | None = None) -> DataFrame:
    """Upsert events keyed by (user_id, event_type), the greatest event_id winning; read the table back."""
    path = table_path or fresh_dir(spark, "event_table")
    table = KeyedTable(path, key=["user_id", "event_type"], version=["event_id", "ts", "value", "props"])
    table.upsert(read_table(spark, warehouse, "events"))
    return table.read(spark, EVENTS)


def keyed_table_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_keyed_table_upsert(spark, warehouse)


def partition_keys_distinct(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct (id, name) partition-key tuples of the keyed table."""
    return read_table(spark, warehouse, "keyed_rows").select("id", "name").distinct()


def _store_layout(spark: SparkSession, warehouse: str):
    return tbl.layout_of(read_table(spark, warehouse, "table_columns"), STORE_KEYSPACE, STORE_TABLE)


def export_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-row report of the keyed table's layout, definition and partition count, written and read back."""
    layout, cql = _store_layout(spark, warehouse)
    report = tbl.export_report(read_table(spark, warehouse, "keyed_rows"), STORE_KEYSPACE, STORE_TABLE, layout, cql)
    path = fresh_dir(spark, "export_report")
    write_report(report, path)
    return spark.read.schema(report.schema).json(files.as_uri(path))


REPORT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("keyspace", "table_name", "partition_key", "clustering", "regular", "cql")]
    + [T.StructField("partitions", T.LongType())]
)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as plain UTF-8 JSON lines."""
    report.coalesce(1).write.json(files.as_uri(path))


def run_export_table_text(spark: SparkSession, warehouse: str, table: str = "customer",
                          partition_key: str = "c_custkey", output: str | None = None) -> DataFrame:
    """Dump a table with a one-column partition key as ``{col: value, ...}`` lines plus a report."""
    out = (output or fresh_dir(spark, "export_table_text")).rstrip("/")
    rows = read_table(spark, warehouse, table)
    tbl.export_lines(rows).write.text(files.as_uri(f"{out}/data"))
    layout, cql = tbl.layout_from_schema(rows.schema, "warehouse", table, [partition_key])
    write_report(tbl.export_report(rows, "warehouse", table, layout, cql), f"{out}/report")
    return spark.read.option("lineSep", "\n").text(files.as_uri(f"{out}/data")).withColumnRenamed("value", "line")


def export_table_text(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_export_table_text(spark, warehouse)


def export_partitions(current: DataFrame, keys: list[str], out: str) -> tuple[DataFrame, bool]:
    """Check directory-name collisions, then (only if there are none) write one directory per key.

    Returns the per-tuple directory table (written once beside the export) and whether data was
    written. Rows are rebalanced by directory before the write (AQE splits a directory holding a large share
    of the rows over several tasks and merges small ones), so each directory gets few files.
    """
    dirs_path = f"{out}/directories"
    tbl.partition_directories(current, keys).write.parquet(files.as_uri(dirs_path))
    dirs = current.sparkSession.read.parquet(files.as_uri(dirs_path))
    collisions = dirs.where("collides").limit(1).count() > 0
    if not collisions:
        lines = tbl.export_with_directory(current, keys).hint("rebalance", "dir")
        lines.write.partitionBy("dir").text(files.as_uri(f"{out}/data"))
    return dirs, not collisions


def run_export_partitioned(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    out = (output or fresh_dir(spark, "export_partitioned")).rstrip("/")
    layout, _ = _store_layout(spark, warehouse)
    current = keyed_table_scan(spark, warehouse)
    dirs, _ = export_partitions(current, layout["partition_key"], out)
    return dirs


def export_partitioned(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per partition-key tuple: directory name, rows and whether the name collides; writes if none do."""
    return run_export_partitioned(spark, warehouse)


def run_export_keyed_table(spark: SparkSession, writes: DataFrame, columns: DataFrame, keyspace: str, table: str,
                           version: list[str], output: str) -> DataFrame:
    """Whole export job: current table, layout, single or partitioned export, report.

    ``writes`` are all writes to the table, ``columns`` describes the key layout of the store's tables. Of
    the writes to one key, the one with the greatest ``version`` columns counts; without any, all rows do.
    The export goes to ``output``: ``data``, and ``report``.
    """
    out = output.rstrip("/")
    layout, cql = tbl.layout_of(columns, keyspace, table)
    keys = layout["partition_key"]
    names = [name for kind in tbl.KINDS for name in layout[kind]]
    current = tbl.current_rows(writes, keys + layout["clustering"], version) if version else writes
    current = current.select(*names)
    if len(keys) == 1:
        branch = "single"
        tbl.export_lines(current).write.text(files.as_uri(f"{out}/data"))
        partitions = current.select(*keys).distinct().count()
        collisions, written = 0, True
    else:
        branch = "partitioned"
        dirs, written = export_partitions(current, keys, out)
        stats = dirs.agg(F.count("*").alias("p"), F.count(F.when(F.col("collides"), 1)).alias("c")).first()
        partitions, collisions = stats.p, stats.c
    lines = spark.read.text(files.as_uri(f"{out}/data")).count() if written else 0
    write_report(tbl.export_report(writes, keyspace, table, layout, cql), f"{out}/report")
    summary = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("partitions", T.LongType()),
            T.StructField("collisions", T.LongType()),
            T.StructField("written", T.BooleanType()),
            T.StructField("lines", T.LongType()),
        ]
    )
    return spark.createDataFrame([(table, branch, partitions, collisions, written, lines)], summary)


def export_keyed_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the keyed table as it stands and sum up what was written."""
    writes, columns = read_table(spark, warehouse, STORE_TABLE), read_table(spark, warehouse, "table_columns")
    out = fresh_dir(spark, "export_keyed_table")
    return run_export_keyed_table(spark, writes, columns, STORE_KEYSPACE, STORE_TABLE, KEYED_ROWS_ORDER, out)


def sensor_table_export(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Export the sensor table, one directory per wearer and activity, and read the lines back.

    Samples of an unknown activity go to ``quarantine``.
    """
    out = (output or fresh_dir(spark, "sensor_table_export")).rstrip("/")
    writes, columns = read_table(spark, warehouse, "accel_samples"), read_table(spark, warehouse, "table_columns")
    known = F.coalesce(F.col("activity").isin(*ACTIVITIES), F.lit(False))
    writes.where(~known).write.parquet(files.as_uri(f"{out}/quarantine"))
    version = ["batch_ms", "acc_x", "acc_y", "acc_z"]
    summary = run_export_keyed_table(spark, writes.where(known), columns, "sensors", "accel_samples", version, out).first()
    if not summary.written:
        raise ValueError(f"{summary.collisions} partition keys share a directory name; nothing was exported")
    if not summary.lines:
        return spark.createDataFrame([], "dir string, line string")
    lines = spark.read.schema("value string, dir string").option("lineSep", "\n").text(files.as_uri(f"{out}/data"))
    return lines.select("dir", F.col("value").alias("line"))


def compact_keyed_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Rewrite the keyed table's batches into one folder and return that folder's rows."""
    return spark.read.schema(KEYED_ROWS).parquet(files.as_uri(table.compact(spark, KEYED_ROWS)))


def run_wide_partition_generate(spark: SparkSession, warehouse: str, table_path: str | None = None) -> DataFrame:
    """Load one wide partition of n rows (n = the keyed_rows row count) into a keyed table."""
    n = read_table(spark, warehouse, "keyed_rows").count()
    path = table_path or fresh_dir(spark, "wide_partition")
    table = KeyedTable(path, key=["name", "alias", "count"])
    table.upsert(tbl.wide_partition_rows(spark, n))
    return table.read(spark, tbl.WIDE_PARTITION)


def wide_partition_generate(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_wide_partition_generate(spark, warehouse)


ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def run_document_index_io(spark: SparkSession, warehouse: str, index_path: str | None = None) -> DataFrame:
    """Index every keyed_rows row as a JSON document and read the index back with a declared schema."""
    index = DocumentIndex(index_path or fresh_dir(spark, "document_index"))
    rows = read_table(spark, warehouse, "keyed_rows")
    docs = rows.select(
        F.expr("uuid()").alias("_id"),
        F.to_json(F.struct(*rows.columns), {"timestampFormat": ISO_MICROS_UTC}).alias("_source"),
    )
    index.index(docs)
    parsed = index.documents(spark).select(
        F.from_json("_source", KEYED_ROWS, {"timestampFormat": ISO_MICROS_UTC}).alias("d")
    )
    return parsed.select("d.*")


def document_index_io(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_document_index_io(spark, warehouse)


# DuckDB statements stating what the jobs above return.
KEYED_TABLE_SCAN_SQL = """
SELECT id, name, clkey, data, version, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, name, clkey
      ORDER BY version DESC, written_at DESC, data DESC NULLS LAST) AS rn FROM keyed_rows
) t WHERE rn = 1
"""

KEYED_TABLE_UPSERT_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_type
      ORDER BY event_id DESC NULLS LAST, ts DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
) t WHERE rn = 1
"""

PARTITION_KEYS_DISTINCT_SQL = "SELECT DISTINCT id, name FROM keyed_rows"

EXPORT_REPORT_SQL = """
WITH c AS (SELECT * FROM table_columns WHERE keyspace = 'store' AND table_name = 'keyed_rows'),
g AS (
  SELECT string_agg(CASE WHEN kind = 'partition_key' THEN column_name END, ', ' ORDER BY position) AS partition_key,
         string_agg(CASE WHEN kind = 'clustering' THEN column_name END, ', ' ORDER BY position) AS clustering,
         string_agg(CASE WHEN kind = 'regular' THEN column_name END, ', ' ORDER BY position) AS regular,
         string_agg(column_name || ' ' || data_type, ', ' ORDER BY CASE kind WHEN 'partition_key' THEN 0
                    WHEN 'clustering' THEN 1 ELSE 2 END, position) AS body
  FROM c
)
SELECT 'store' AS keyspace, 'keyed_rows' AS table_name, partition_key, clustering, regular,
       'CREATE TABLE store.keyed_rows (' || body || ', PRIMARY KEY ((' || partition_key || '), ' || clustering || '))' AS cql,
       (SELECT count(*) FROM (SELECT DISTINCT id, name FROM keyed_rows)) AS partitions
FROM g
"""

EXPORT_TABLE_TEXT_SQL = """
SELECT '{c_custkey: ' || coalesce(CAST(c_custkey AS VARCHAR), 'null') || ', c_name: ' || coalesce(c_name, 'null')
    || ', c_nationkey: ' || coalesce(CAST(c_nationkey AS VARCHAR), 'null')
    || ', c_acctbal: ' || coalesce(CAST(c_acctbal AS VARCHAR), 'null')
    || ', c_mktsegment: ' || coalesce(c_mktsegment, 'null') || '}' AS line
FROM customer
"""

_CURRENT_SQL = KEYED_TABLE_SCAN_SQL

EXPORT_PARTITIONED_SQL = f"""
WITH t AS (SELECT id, name, count(*) AS n_rows FROM ({_CURRENT_SQL}) c GROUP BY id, name),
d AS (SELECT *, regexp_replace(id, '[-+.^:, \\t\\n\\x0B\\f\\r]', '', 'g') || '-' || regexp_replace(name, '[-+.^:, \\t\\n\\x0B\\f\\r]', '', 'g') AS dir FROM t)
SELECT id, name, dir, n_rows, count(*) OVER (PARTITION BY dir) > 1 AS collides FROM d
"""

WIDE_PARTITION_GENERATE_SQL = """
SELECT 'u1' AS name, 1 AS alias, i AS count, 'data-' || CAST(i AS VARCHAR) AS data
FROM range(0, (SELECT count(*) FROM keyed_rows)) t(i)
"""

DOCUMENT_INDEX_IO_SQL = "SELECT id, name, clkey, data, version, written_at FROM keyed_rows"
