"""Keyed tables and their export: current state, partition keys, text dumps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import braced_line, directory_name
from millrace.sources.batch_store import latest_per_key

KINDS = ("partition_key", "clustering", "regular")


def current_rows(writes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The table after all writes: per key, the row with the greatest ``order`` (NULLs lowest)."""
    return latest_per_key(writes, key, order)


def key_layout(columns: DataFrame, keyspace: str, table: str) -> DataFrame:
    """One row per kind with the table's column names of that kind, ordered by position."""
    cols = columns.where((F.col("keyspace") == keyspace) & (F.col("table_name") == table))
    return cols.groupBy("keyspace", "table_name", "kind").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("cols")
    )


def layout_names(layout_rows: list, kind: str) -> list[str]:
    """Column names of one kind from collected layout rows (the layout is a few rows of metadata)."""
    for r in layout_rows:
        if r.kind == kind:
            return [c.column_name for c in r.cols]
    return []


def export_lines(table: DataFrame) -> DataFrame:
    """Each row as ``{col: value, ...}`` in schema order."""
    fields = [(f.name, f.dataType) for f in table.schema.fields]
    return table.select(braced_line(fields).alias("line"))


def partition_directories(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per distinct partition-key tuple: its directory name, row count and whether the name collides."""
    tuples = table.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    named = tuples.withColumn("dir", directory_name(*[F.col(k) for k in keys]))
    same_dir = Window.partitionBy("dir")
    return named.withColumn("collides", F.count("*").over(same_dir) > 1).select(*keys, "dir", "n_rows", "collides")


def export_with_directory(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows as export lines with their partition directory name, for a partitioned text write."""
    fields = [(f.name, f.dataType) for f in table.schema.fields]
    return table.select(directory_name(*[F.col(k) for k in keys]).alias("dir"), braced_line(fields).alias("line"))


def ddl_text(keyspace: str, table: str, layout_rows: list) -> str:
    """A CQL-style definition of the table from its key layout."""
    cols = []
    for kind in KINDS:
        for r in layout_rows:
            if r.kind == kind:
                cols.extend((c.column_name, c.data_type) for c in r.cols)
    pk = ", ".join(layout_names(layout_rows, "partition_key"))
    ck = layout_names(layout_rows, "clustering")
    primary = f"(({pk})" + "".join(f", {c}" for c in ck) + ")"
    body = ", ".join(f"{n} {t}" for n, t in cols)
    return f"CREATE TABLE {keyspace}.{table} ({body}, PRIMARY KEY {primary})"


def export_report(writes: DataFrame, keyspace: str, table: str, layout: dict[str, list[str]], cql: str) -> DataFrame:
    """One row: keyspace, table, the three column groups, the definition and the partition count.

    ``layout`` maps each kind to its column names in position order; the partition count is the
    number of distinct partition-key tuples in ``writes``.
    """
    keys = layout["partition_key"]
    partitions = writes.select(*keys).distinct().agg(F.count("*").alias("partitions"))
    return partitions.select(
        F.lit(keyspace).alias("keyspace"),
        F.lit(table).alias("table_name"),
        *[F.lit(", ".join(layout.get(k, []))).alias(k) for k in KINDS],
        F.lit(cql).alias("cql"),
        "partitions",
    )


def layout_of(columns: DataFrame, keyspace: str, table: str) -> tuple[dict[str, list[str]], str]:
    """Column names per kind and the table definition, read from the key-layout metadata table."""
    rows = key_layout(columns, keyspace, table).collect()
    return {k: layout_names(rows, k) for k in KINDS}, ddl_text(keyspace, table, rows)


def layout_from_schema(schema: T.StructType, keyspace: str, table: str, partition_key: list[str],
                       clustering: list[str] = ()) -> tuple[dict[str, list[str]], str]:
    """Column names per kind and a table definition for a table described only by its schema."""
    names = [f.name for f in schema.fields]
    regular = [n for n in names if n not in partition_key and n not in clustering]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    pk = ", ".join(partition_key)
    primary = f"(({pk})" + "".join(f", {c}" for c in clustering) + ")"
    body = ", ".join(f"{n} {types[n]}" for n in [*partition_key, *clustering, *regular])
    layout = {"partition_key": list(partition_key), "clustering": list(clustering), "regular": regular}
    return layout, f"CREATE TABLE {keyspace}.{table} ({body}, PRIMARY KEY {primary})"


def wide_partition_rows(spark, n: int) -> DataFrame:
    """n rows of one wide partition: name 'u1', alias 1, count i and data 'data-<i>'."""
    return spark.range(n).select(
        F.lit("u1").alias("name"),
        F.lit(1).alias("alias"),
        F.col("id").alias("count"),
        F.concat(F.lit("data-"), F.col("id").cast("string")).alias("data"),
    )


WIDE_PARTITION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("alias", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)
