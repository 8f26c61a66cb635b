"""Cutting lineage: intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from ``spark.checkpoint.dir``, so a lost executor loses nothing.

    Spark removes the files when the DataFrame is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
