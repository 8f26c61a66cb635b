"""Fixed-size binary record files: a splittable reader and a committing writer (Python data sources).

A record file is a plain concatenation of records of ``recordSize`` bytes (default 100): the
first ``keySize`` bytes (default 10) are the key and the rest the value, with no framing.

Reader ``fixed_records``: files below the path, in name order, are split into ranges that start
and end on record boundaries. Each output row carries ``path``, ``offset`` (byte position in its
file), ``key``, ``value`` and ``record_index``, the record's position in storage order across all
files (computed at planning time from the file sizes, so no global sort or window is needed).
A file whose length is not a multiple of the record size makes planning fail with its name.

Writer ``fixed_records``: each task writes its partition's records to a temporary file; the job
commit publishes ``part-<partition>.rec`` files, so a failed or speculative attempt leaves nothing
visible and file names follow partition order (a range-partitioned sort writes files whose
concatenation in name order is sorted). Empty partitions write no file. A folder that holds records
already is refused.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from millrace.sources import files

FORMAT = "fixed_records"
SCHEMA = "path string, offset bigint, key binary, value binary, record_index bigint"
#: Bytes read at a time. A worker holds several copies of them while it makes an Arrow batch.
_CHUNK_BYTES = 1 << 20


@dataclass
class RecordRange(InputPartition):
    path: str
    start: int
    length: int
    first_index: int


@dataclass
class WrittenFile(WriterCommitMessage):
    temp: str
    final: str
    records: int


class FixedRecordReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.record = int(options.get("recordSize", 100))
        self.key = int(options.get("keySize", 10))
        self.split = int(options.get("splitRecords", 1 << 20)) * self.record

    def partitions(self):
        listed = sorted(
            (i for i in files.list_files(self.path) if not self._hidden(i.path)), key=lambda i: i.path
        )
        ranges, index = [], 0
        for info in listed:
            size = info.size or 0
            if size % self.record:
                raise ValueError(f"record file {info.path} has {size} bytes, not a multiple of {self.record}")
            for start in range(0, size, self.split):
                length = min(self.split, size - start)
                ranges.append(RecordRange(info.path, start, length, index + start // self.record))
            index += size // self.record
        return ranges or [RecordRange("", 0, 0, 0)]

    def _hidden(self, path: str) -> bool:
        """Whether the file, or a folder between it and the root, starts with ``_`` or a dot."""
        _, root = files.resolve(self.path)
        below = path[len(root.rstrip("/")) :] or posixpath.basename(path)
        return any(part.startswith(("_", ".")) for part in below.split("/"))

    def _uri(self, path: str) -> str:
        if "://" in self.path and not self.path.startswith("file:"):
            return self.path.split("://", 1)[0] + "://" + path.lstrip("/")
        return files.as_uri(path)

    def read(self, partition: RecordRange):
        if partition.length == 0:
            return
        fs, _ = files.resolve(self.path)
        rec, key = self.record, self.key
        step = max(rec, (_CHUNK_BYTES // rec) * rec)
        with fs.open_input_file(partition.path) as f:
            done = 0
            while done < partition.length:
                want = min(step, partition.length - done)
                buf = f.read_at(want, partition.start + done)
                n = len(buf) // rec
                rows = np.frombuffer(buf, dtype=np.uint8, count=n * rec).reshape(n, rec)
                keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(key), n, [None, pa.py_buffer(np.ascontiguousarray(rows[:, :key]))])
                vals = pa.FixedSizeBinaryArray.from_buffers(pa.binary(rec - key), n, [None, pa.py_buffer(np.ascontiguousarray(rows[:, key:]))])
                first = (partition.start + done) // rec
                offsets = (np.arange(n, dtype=np.int64) + first) * rec
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(self._uri(partition.path), n),
                        pa.array(offsets),
                        keys.cast(pa.binary()),
                        vals.cast(pa.binary()),
                        pa.array(partition.first_index + (offsets - partition.start) // rec),
                    ],
                    names=["path", "offset", "key", "value", "record_index"],
                )
                done += n * rec


class FixedRecordWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.key = int(options.get("keySize", 10))
        self.value = int(options.get("recordSize", 100)) - self.key

    @staticmethod
    def _fixed(column, width: int) -> np.ndarray:
        """The column's bytes as an (n, width) array; every value must be exactly ``width`` bytes."""
        fixed = column.cast(pa.binary(width))
        n = len(fixed)
        data = np.frombuffer(fixed.buffers()[1], dtype=np.uint8)
        return data[fixed.offset * width:(fixed.offset + n) * width].reshape(n, width)

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        temp = f"{self.path}/_temporary/{uuid.uuid4().hex}-{pid:05d}.rec"
        fs, local = files.resolve(temp)
        out, written = None, 0
        try:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                if out is None:
                    fs.create_dir(local.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(local, compression=None)
                keys = self._fixed(batch.column("key"), self.key)
                vals = self._fixed(batch.column("value"), self.value)
                out.write(np.hstack([keys, vals]).tobytes())
                written += batch.num_rows
        finally:
            if out is not None:
                out.close()
        if out is None:
            return WrittenFile("", "", 0)
        return WrittenFile(temp, f"{self.path}/part-{pid:010d}.rec", written)

    def commit(self, messages):
        def publish(m):
            fs, src = files.resolve(m.temp)
            fs.move(src, files.resolve(m.final)[1])

        with ThreadPoolExecutor(32) as pool:
            list(pool.map(publish, [m for m in messages if m is not None and m.temp]))
        files.write_bytes(f"{self.path}/_SUCCESS", b"")

    def abort(self, messages):
        pass


class FixedRecordDataSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return FixedRecordReader(self.options)

    def writer(self, schema, overwrite):
        return FixedRecordWriter(self.options)


def register(spark) -> None:
    from millrace.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FixedRecordDataSource)


def read_records(spark, path: str, split_records: int = 1 << 20):
    """Records of the files below ``path`` with path, offset and storage-order index."""
    register(spark)
    return spark.read.format(FORMAT).option("splitRecords", split_records).load(path)


def write_records(df, path: str) -> None:
    """Write ``key`` then ``value`` of every row, unframed, one file per partition."""
    register(df.sparkSession)
    if any(not i.base_name.startswith(("_", ".")) for i in files.list_dir(path)):
        raise FileExistsError(f"{path} holds records already")
    df.select("key", "value").write.format(FORMAT).mode("append").save(path)
