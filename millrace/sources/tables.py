"""Reading tables from a warehouse folder that holds one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.schemas import TABLES


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (no inference), or as stored if undeclared."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(warehouse, name))


def stream_table(spark: SparkSession, warehouse: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with its declared schema.

    The file stream source needs a directory or a glob, so a single-file dataset is
    addressed through a one-character glob class that matches only itself.
    """
    path = table_path(warehouse, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
