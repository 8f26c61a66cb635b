"""Batch folders: repeatable writes of one batch each, and the stores built on them.

A sink written once per batch (a streaming micro-batch or one batch job) keeps each batch in its
own folder ``batch=<order>-<key>/attempt=<n>``. The key tells a batch from those of all other writers: a
stream's keys are made of an id of its own and the batch's number. The order says which batch came later.
Writers that take the same order at once still have folders of their own. A batch counts once it has a
committed attempt (Spark's ``_SUCCESS`` marker). Writing a batch that is already committed is a no-op,
and a failed attempt is left aside and never read, so a retried or replayed batch neither duplicates nor
loses rows and nothing is ever deleted.

``KeyedTable`` and ``DocumentIndex`` are file stand-ins for a wide-column store and a search index:
appends are upserts, and a read keeps the latest row per key.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources import files

_SUCCESS = "_SUCCESS"


class BatchFolder:
    """A folder holding one sub-folder per committed batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _attempts(self, batch: str) -> list[tuple[int, str, bool]]:
        out = []
        for info in files.list_dir(f"{self.root}/batch={batch}"):
            if info.base_name.startswith("attempt="):
                path = f"{self.root}/batch={batch}/{info.base_name}"
                out.append((int(info.base_name.split("=", 1)[1]), path, files.exists(f"{path}/{_SUCCESS}")))
        return sorted(out)

    def committed_attempt(self, batch: str) -> str | None:
        return next((path for _, path, done in self._attempts(batch) if done), None)

    def write(self, key: str | int | None, write: Callable[[str], None]) -> str:
        """Run ``write(path)`` for the batch unless it is already committed; return the committed path.

        Without a key the batch is a new one. A new batch comes after all that were ever begun.
        """
        key = uuid.uuid4().hex if key is None else str(key)
        compact, covered = self.compacted()
        begun = self.batches()
        batch = next((b for b in begun if b.split("-", 1)[1] == key), None) or f"{max(map(batch_order, begun), default=-1) + 1}-{key}"
        done = compact if batch in covered else self.committed_attempt(batch)
        if done is not None:
            return done
        path = f"{self.root}/batch={batch}/attempt={len(self._attempts(batch))}"
        write(path)
        return path

    def batches(self) -> list[str]:
        """All batches ever begun, as ``<order>-<key>``, in order."""
        names = [info.base_name for info in files.list_dir(self.root)]
        return sorted((n.split("=", 1)[1] for n in names if n.startswith("batch=")), key=lambda b: (batch_order(b), b))

    def _compactions(self) -> list[int]:
        names = [info.base_name for info in files.list_dir(self.root)]
        return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("compact=")), reverse=True)

    def compacted(self) -> tuple[str | None, frozenset[str]]:
        """The folder of the latest complete compaction, and the batches whose rows it holds."""
        for n in self._compactions():
            path = f"{self.root}/compact={n}"
            if files.exists(f"{path}/rows/{_SUCCESS}"):
                return f"{path}/rows", frozenset(json.loads(files.read_bytes(f"{path}/batches.json")))
        return None, frozenset()

    def compact(self, batches: Iterable[str], write: Callable[[str], None]) -> str:
        """Let one folder, filled by ``write(path)``, stand for ``batches`` from now on.

        The batches are retired by Spark's marker in the new folder, so a failed run changes nothing, and
        batches written meanwhile stay. Retired folders are no longer read; none is deleted.
        """
        path = f"{self.root}/compact={max(self._compactions(), default=-1) + 1}"
        files.write_bytes(f"{path}/batches.json", json.dumps(sorted(batches)).encode())
        write(f"{path}/rows")
        return f"{path}/rows"

    def committed_paths(self) -> list[tuple[str, str]]:
        """Name and folder of each committed batch that isn't part of a compaction, in order."""
        covered = self.compacted()[1]
        found = ((b, self.committed_attempt(b)) for b in self.batches() if b not in covered)
        return [(b, path) for b, path in found if path is not None]


def batch_order(batch: str) -> int:
    return int(batch.split("-", 1)[0])


def stream_keys(checkpoint: str) -> Callable[[int], str]:
    """The key of each batch number of a stream, whatever else writes to the same sink.

    The stream's id is kept beside its checkpoint, so a restarted stream finds its own batches again.
    """
    marker = f"{checkpoint.rstrip('/')}/writer-id"
    if not files.exists(marker):
        files.write_bytes(marker, uuid.uuid4().hex.encode())
    writer = files.read_bytes(marker).decode()
    return lambda number: f"{writer}-{number}"


def _read_batches(spark: SparkSession, paths: list[tuple[str, str]], read: Callable[[list[str]], DataFrame],
                  empty: T.StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], T.StructType([*empty.fields, T.StructField("_batch", T.LongType())]))
    # One read over all committed folders; the batch's order is recovered from each file's path.
    df = read([files.as_uri(p) for _, p in paths])
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)-", 1).cast("long")
    return df.withColumn("_batch", batch)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key`` (NULLs lowest); exact repeats collapse.

    A hash aggregate of ``max(struct(order..., row))`` runs map-side first, so a key written many
    times is reduced before the shuffle and no key's rows are gathered into one task.
    """
    rest = [c for c in df.columns if c not in key]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.max(ranked).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


class KeyedTable:
    """A keyed table kept as Parquet batch folders; reads keep the latest row per primary key.

    With ``fmt`` (for example ``org.apache.spark.sql.cassandra``) and its ``options`` (keyspace,
    table), writes and reads go to that store instead, which applies upserts by primary key itself.
    Rows need a value in all ``required`` columns, by default the whole key. In the rest of a key, NULL
    equals NULL.
    """

    def __init__(self, root: str, key: list[str], version: list[str] | None = None, fmt: str | None = None,
                 options: dict | None = None, required: list[str] | None = None):
        self.folder = BatchFolder(root)
        self.key = list(key)
        self.required = self.key if required is None else list(required)
        self.version = list(version or [])
        self.fmt = fmt
        self.options = dict(options or {})

    def upsert(self, df: DataFrame, batch_id: str | int | None = None) -> DataFrame:
        """Write the rows without NULL in a required column; return the rejected rows (lazy)."""
        ok = F.lit(True)
        for k in self.required:
            ok = ok & F.col(k).isNotNull()
        if self.fmt:
            current = latest_per_key(df.where(ok), self.key, self.version) if self.version else df.where(ok)
            current.write.format(self.fmt).options(**self.options).mode("append").save()
        else:
            self.folder.write(batch_id, lambda path: df.where(ok).write.parquet(files.as_uri(path)))
        return df.where(~ok)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table as it stands: one row per key, greatest version then latest batch winning."""
        if self.fmt:
            return spark.read.format(self.fmt).options(**self.options).load().select(*schema.fieldNames())
        return self._current(spark, schema)[0].drop("_batch")

    def _current(self, spark: SparkSession, schema: T.StructType) -> tuple[DataFrame, set[str]]:
        """The current rows with the batch each was written in, and the batches read for them."""
        compact, covered = self.folder.compacted()
        paths = self.folder.committed_paths()
        rows = _read_batches(spark, paths, lambda ps: spark.read.schema(schema).parquet(*ps), schema)
        if compact:
            batch = T.StructField("_batch", T.LongType())
            rows = rows.union(spark.read.schema(T.StructType([*schema.fields, batch])).parquet(files.as_uri(compact)))
        return latest_per_key(rows, self.key, [*self.version, "_batch"]), covered | {b for b, _ in paths}

    def compact(self, spark: SparkSession, schema: T.StructType) -> str:
        """Rewrite all batches into one folder that holds the current row of each key; return the folder.

        The table reads the same before and after. Each row keeps the number of its batch, so a later write
        wins or loses as if nothing had been rewritten.
        """
        if self.fmt:
            raise ValueError("a store behind a connector compacts itself")
        current, batches = self._current(spark, schema)
        return self.folder.compact(batches, lambda path: current.write.parquet(files.as_uri(path)))


INDEX_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_source", T.StringType())])


class DocumentIndex:
    """A search index kept as JSON-lines batch folders of ``{"_id": ..., "_source": "<json>"}``.

    Indexing a document id again replaces it; a read keeps the document of the latest batch.
    """

    def __init__(self, root: str, fmt: str | None = None, options: dict | None = None):
        self.folder = BatchFolder(root)
        self.fmt = fmt
        self.options = dict(options or {})

    def index(self, docs: DataFrame, batch_id: str | int | None = None) -> str:
        """Index ``docs`` with columns ``_id`` and ``_source`` (the document's JSON text).

        With ``fmt`` (a search-index data source) the JSON texts are sent as documents under their
        ids, with the source's own options (for example ``es.resource``, ``es.input.json``).
        """
        if self.fmt:
            docs.select("_id", "_source").write.format(self.fmt).options(**self.options).mode("append").save()
            return self.options.get("path", "")
        return self.folder.write(batch_id, lambda path: docs.select("_id", "_source").write.json(files.as_uri(path)))

    def index_rows(self, rows: DataFrame, id_col: Column | None = None, batch_id: str | int | None = None) -> str:
        """Index each row as a JSON document whose fields are the column names."""
        doc_id = id_col if id_col is not None else F.expr("uuid()")
        docs = rows.select(doc_id.cast("string").alias("_id"), F.to_json(F.struct(*rows.columns)).alias("_source"))
        return self.index(docs, batch_id)

    def raw(self, spark: SparkSession) -> DataFrame:
        if self.fmt:
            found = spark.read.format(self.fmt).options(**self.options).load()
            return found.select("_id", "_source", F.lit(0).cast("long").alias("_batch"))
        return _read_batches(spark, self.folder.committed_paths(), lambda ps: spark.read.schema(INDEX_SCHEMA).json(ps), INDEX_SCHEMA)

    def documents(self, spark: SparkSession) -> DataFrame:
        """``_id`` and ``_source`` of every live document."""
        return latest_per_key(self.raw(spark), ["_id"], ["_batch"]).select("_id", "_source")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Live documents parsed with a declared schema."""
        docs = self.documents(spark)
        return docs.select(F.from_json("_source", schema).alias("d")).select("d.*")

