"""Intermediate tables in the folder that all executors share.

Tables are written below the session's checkpoint folder (``spark.checkpoint.dir``)
and read back. That cuts the lineage, survives lost executors and tells Spark the
exact size of each table, so that its own broadcast limit decides how to join it.
The folders belong to one run; they may be deleted once its results are read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the checkpoint folder.

    Only a session that runs inside one process may lack that setting; it gets a
    temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="boxrate-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new shared folder and read back."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of text that Python tasks get at once, unless the session has its own limit."""
    if int(spark.conf.get(ARROW_BATCH_BYTES, str(2**31 - 1)).rstrip("b")) >= 2**31 - 1:
        spark.conf.set(ARROW_BATCH_BYTES, str(16 << 20))
