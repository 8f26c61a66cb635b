"""Session helpers: where jobs put the files they create.

Jobs that must write (indexes, keyed tables, models, checkpoints) and are not given an explicit
location write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. Each call
gets a fresh sub-folder, so a job never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass explicit output locations or configure a "
            "shared checkpoint folder on the session"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/millrace/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = 2_000_000) -> int:
    """Tasks for generating ``rows`` rows: one a core at least, and more as the rows grow."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Session settings for what is planned inside the block."""
    old = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the executors' Python workers (once per application).

    Jobs that run Python inside tasks (record files, generator state, chunked copies) call this,
    so they work whatever folder the driver was started from and on executors without the package
    installed. The package is zipped into a fresh folder below the shared folder and added with
    ``SparkContext.addPyFile``. ``package_dir`` defaults to this library's own package.
    """
    import io
    import os
    import zipfile

    from millrace.sources import files

    pkg = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, pkg)
    if key in _SHIPPED:
        return
    name = os.path.basename(pkg)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, names in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for n in names:
                if n.endswith((".py", ".sql")):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.join(name, os.path.relpath(full, pkg)))
    archive = f"{fresh_dir(spark, 'code-' + name)}/{name}.zip"
    files.write_bytes(archive, buffer.getvalue())
    spark.sparkContext.addPyFile(files.as_uri(archive))
    _SHIPPED.add(key)
