"""Helpers for iterative jobs (graph walks): cutting lineage between rounds.

Iterative joins grow the logical plan each round. ``cut_lineage`` writes a
round's result to the session's reliable checkpoint folder
(``spark.checkpoint.dir``), so later rounds plan and recover from stored data
instead of recomputing every earlier round. Jobs that replace a table they read
also rely on it, so a cluster session without that folder is an error. A session
that runs inside one process gets a temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="boxrate-")
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
