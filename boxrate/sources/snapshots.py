"""Tables of days whose contents change all at once.

New rows go into a folder of their own. A snapshot lists the folders that make up the
table, and which days to take from each; it is one row in one file, written last. So
readers see the old table or the new one, and a job that stops in between leaves the
old one as it was. Folders that no snapshot needs any more are never deleted here;
remove them when no reader is left.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "estimation_date"
SNAPSHOTS = "number int, run_date timestamp_ntz, parts array<struct<folder: string, days: array<date>>>"


@dataclass(frozen=True)
class Snapshot:
    """State of a table: its folders, each with the days that it holds (``None`` for all in it), and the run that made it."""

    number: int
    run_date: dt.datetime | None
    parts: tuple[tuple[str, tuple[dt.date, ...] | None], ...]


NOTHING = Snapshot(0, None, ())


class SnapshotTable:
    """One table below ``path``; ``order`` sorts the rows of each file."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, order: Sequence[str]):
        self.spark, self.path, self.schema, self.order = spark, path, schema, list(order)

    def create(self) -> None:
        """Write an empty list of snapshots; call it only where there is none."""
        self.spark.createDataFrame([], SNAPSHOTS).write.parquet(f"{self.path}/snapshots")

    def states(self, run_date: dt.datetime | None = None) -> tuple[Snapshot, Snapshot]:
        """The latest snapshot, and the latest that another run than that of ``run_date`` made."""
        rows = self.spark.read.schema(SNAPSHOTS).parquet(f"{self.path}/snapshots")
        other = F.lit(True) if run_date is None else ~F.col("run_date").eqNullSafe(F.lit(run_date).cast("timestamp_ntz"))
        whole = F.struct(*rows.columns)
        found = rows.agg(F.max_by(whole, "number"), F.max_by(whole, F.when(other, F.col("number")))).first()
        return tuple(NOTHING if r is None else Snapshot(r["number"], r["run_date"], tuple((p["folder"], None if p["days"] is None else tuple(p["days"])) for p in r["parts"])) for r in found)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Rows of a snapshot, by default the latest."""
        snapshot = self.states()[0] if snapshot is None else snapshot
        parts = [self._part(*part) for part in snapshot.parts]
        return functools.reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, run_date: dt.datetime | None = None, latest: Snapshot | None = None) -> DataFrame:
        """Make ``rows`` the whole table, and return it. ``latest`` is the snapshot before, if it is known."""
        return self._publish(((self._written(rows), None),), run_date, latest or self.states()[0])

    def replace_days(self, rows: DataFrame, days: Sequence[dt.date], run_date: dt.datetime | None = None) -> DataFrame:
        """Make ``rows`` the contents of ``days``; the files of other days stay as they are."""
        gone, kept, latest = set(days), [], self.states()[0]
        for folder, held in latest.parts:
            held = [r[DAY] for r in self._part(folder, None).select(DAY).distinct().collect()] if held is None else held
            if left := tuple(sorted(set(held) - gone)):
                kept.append((folder, left))
        return self._publish((*kept, (self._written(rows), tuple(sorted(gone)))), run_date, latest)

    def _part(self, folder: str, days: tuple[dt.date, ...] | None) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
        return rows if days is None else rows.where(F.col(DAY).isin(list(days)))

    def _written(self, rows: DataFrame) -> str:
        """Folder of newly written rows: a few files in the order of the days, so that readers of some days skip the rest."""
        folder = f"rows-{uuid.uuid4().hex}"
        ordered = rows.select(*self.schema.fieldNames()).repartition(DAY).sortWithinPartitions(*self.order)
        ordered.write.parquet(f"{self.path}/{folder}")
        return folder

    def _publish(self, parts: tuple, run_date: dt.datetime | None, latest: Snapshot) -> DataFrame:
        snapshot = Snapshot(latest.number + 1, run_date, parts)
        folders = [F.struct(F.lit(folder).alias("folder"), (F.lit(None) if days is None else F.array(*map(F.lit, days))).cast("array<date>").alias("days")) for folder, days in parts]
        row = self.spark.range(1, numPartitions=1).select(F.lit(snapshot.number).alias("number"), F.lit(run_date).cast("timestamp_ntz").alias("run_date"), F.array(*folders).alias("parts"))
        row.write.mode("append").parquet(f"{self.path}/snapshots")
        return self.read(snapshot)
