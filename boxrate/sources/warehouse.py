"""Warehouse layout: raw, stage and final layers of Parquet tables under one root folder.

Tables live at ``<root>/<layer>/<table>`` and are addressed by path, so any
shared file system or object store works and no catalog service is needed.

* ``raw/datapoints`` and ``raw/charges`` hold loaded feed files, partitioned by
  ``file_id``. A file is written into its own partition first and recorded in
  the ledger (``raw/file_metadata``) last; readers only see partitions the
  ledger lists, and a retry overwrites the partition of an unrecorded file, so
  a crash between the two writes never doubles or loses rows.
* ``raw/ports``, ``raw/regions`` and ``raw/exchange_rates`` are snapshots,
  replaced on every load.
* ``stage/datapoints`` and ``stage/charges`` hold staged rows, partitioned by
  the ``file_id`` that delivered them, for the same retry safety.
* ``stage/ports_quarantine`` holds the surplus rows of repeated port ids with the
  reason; each refresh replaces it.
* ``stage/withdrawn_companies`` lists shippers that have left the data pool; none of
  their contracts are staged any more.
* ``final/charges_aggregated`` is the published daily lane price table,
  ``final/lane_coverage`` the coverage kept by streams and ``final/counter`` the run
  audit. Each is replaced all at once (see ``sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxrate.sources.snapshots import SnapshotTable

RAW, STAGE, FINAL = "raw", "stage", "final"

DATAPOINTS_SCHEMA = T.StructType([
    T.StructField("d_id", T.LongType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("origin_pid", T.LongType()),
    T.StructField("destination_pid", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("equipment_id", T.IntegerType()),
])
CHARGES_SCHEMA = T.StructType([
    T.StructField("d_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("charge_value", T.DoubleType()),
])
FEED_SCHEMAS = {"datapoints": DATAPOINTS_SCHEMA, "charges": CHARGES_SCHEMA}

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.IntegerType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_path", T.StringType()),
    T.StructField("processed_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("estimation_date", T.DateType()),
    T.StructField("before_lane", T.IntegerType()),
    T.StructField("before_equipment", T.IntegerType()),
    T.StructField("before_origin_port", T.IntegerType()),
    T.StructField("before_dest_port", T.IntegerType()),
    T.StructField("after_lane", T.IntegerType()),
    T.StructField("after_equipment", T.IntegerType()),
    T.StructField("after_origin_port", T.IntegerType()),
    T.StructField("after_dest_port", T.IntegerType()),
    T.StructField("run_date", T.TimestampNTZType()),
])
STAGED_DATAPOINTS_SCHEMA = T.StructType([
    T.StructField("datapoint_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("origin_port_id", T.LongType()),
    T.StructField("destination_port_id", T.LongType()),
    T.StructField("valid_from_date", T.DateType()),
    T.StructField("valid_to_date", T.DateType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("equipment_id", T.IntegerType()),
    T.StructField("lane_id", T.StringType()),
])
STAGED_CHARGES_SCHEMA = T.StructType([
    T.StructField("datapoint_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("charge_value", T.DoubleType()),
])
STAGED_SCHEMAS = {"datapoints": STAGED_DATAPOINTS_SCHEMA, "charges": STAGED_CHARGES_SCHEMA}
PRICES_SCHEMA = T.StructType([
    T.StructField("estimation_date", T.DateType()),
    T.StructField("lane_id", T.StringType()),
    T.StructField("equipment_id", T.IntegerType()),
    T.StructField("avg_charge_usd", T.DoubleType()),
    T.StructField("median_charge_usd", T.DoubleType()),
    T.StructField("origin_port_id", T.IntegerType()),
    T.StructField("origin_port_name", T.StringType()),
    T.StructField("origin_region_slug", T.StringType()),
    T.StructField("destination_port_id", T.IntegerType()),
    T.StructField("destination_port_name", T.StringType()),
    T.StructField("destination_region_slug", T.StringType()),
    T.StructField("dq_ok", T.BooleanType()),
])
COVERAGE_SCHEMA = T.StructType([
    T.StructField("estimation_date", T.DateType()),
    T.StructField("lane_id", T.StringType()),
    T.StructField("equipment_id", T.IntegerType()),
    T.StructField("company_coverage", T.LongType()),
    T.StructField("supplier_coverage", T.LongType()),
])
STREAM_STATS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_no", T.IntegerType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_staged", T.LongType()),
])
ARRIVAL_STATS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_no", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("incomplete_rows", T.LongType()),
    T.StructField("seen_ids", T.LongType()),
    T.StructField("distinct_ids", T.LongType()),
])
SEEN_IDS_SCHEMA = T.StructType([T.StructField("d_id", T.LongType()), T.StructField("feed", T.StringType()),
                                T.StructField("file_no", T.IntegerType())])
SNAPSHOT_SCHEMAS = {
    "ports": T.StructType([T.StructField(c, t) for c, t in (
        ("pid", T.LongType()), ("code", T.StringType()), ("slug", T.StringType()), ("name", T.StringType()),
        ("country", T.StringType()), ("country_code", T.StringType()))]),
    "regions": T.StructType([T.StructField(c, T.StringType()) for c in ("slug", "name", "parent")]),
    "exchange_rates": T.StructType([T.StructField("day", T.DateType()), T.StructField("currency", T.StringType()),
                                    T.StructField("rate", T.DoubleType())]),
}

RAW_TABLES = ("datapoints", "charges", "exchange_rates", "ports", "regions")
LEDGER = "file_metadata"
PRICES = "charges_aggregated"
AUDIT = "counter"
COVERAGE = "lane_coverage"
QUARANTINE = "ports_quarantine"
STREAM_STATS = "stream_file_stats"
ARRIVAL_STATS = "arrival_file_stats"
SEEN_IDS = "seen_ids"
WITHDRAWN = "withdrawn_companies"
WITHDRAWN_SCHEMA = T.StructType([T.StructField("company_id", T.IntegerType())])
LANE_DAY_ORDER = ("estimation_date", "lane_id", "equipment_id")


def _partitioned_last(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([*[f for f in schema.fields if f.name not in names],
                         *[f for n in names for f in schema.fields if f.name == n]])


def _with_partition(schema: T.StructType, name: str, dtype=T.IntegerType()) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, dtype)])


# Partitioned tables are read with their declared schema: an empty partitioned
# table has no data file to infer it from.
PARTITIONED_SCHEMAS = {
    (RAW, "datapoints"): _with_partition(DATAPOINTS_SCHEMA, "file_id"),
    (RAW, "charges"): _with_partition(CHARGES_SCHEMA, "file_id"),
    (STAGE, "datapoints"): _with_partition(STAGED_DATAPOINTS_SCHEMA, "file_id"),
    (STAGE, "charges"): _with_partition(STAGED_CHARGES_SCHEMA, "file_id"),
    (STAGE, STREAM_STATS): _partitioned_last(STREAM_STATS_SCHEMA, "feed", "file_no"),
    (STAGE, ARRIVAL_STATS): _partitioned_last(ARRIVAL_STATS_SCHEMA, "feed", "file_no"),
    (STAGE, SEEN_IDS): _partitioned_last(SEEN_IDS_SCHEMA, "feed", "file_no"),
}


class Warehouse:
    """Paths and typed tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.price_table = SnapshotTable(spark, self.path(FINAL, PRICES), PRICES_SCHEMA, LANE_DAY_ORDER)
        self.coverage_table = SnapshotTable(spark, self.path(FINAL, COVERAGE), COVERAGE_SCHEMA, LANE_DAY_ORDER)
        self.audit_table = SnapshotTable(spark, self.path(FINAL, AUDIT), AUDIT_SCHEMA, ("run_date", "estimation_date"))

    # -- paths and existence ------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self._has_path(self.path(layer, table))

    def _has_path(self, path: str) -> bool:
        try:
            self.spark.read.format("binaryFile").load(path).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, table: str) -> DataFrame:
        """A table as it is now; those of the final layer are read at their latest snapshot."""
        if layer == FINAL:
            return {PRICES: self.price_table, COVERAGE: self.coverage_table, AUDIT: self.audit_table}[table].read()
        schema = PARTITIONED_SCHEMAS.get((layer, table))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(layer, table))

    def _create_empty(self, layer: str, table: str, schema: T.StructType, partition: str | None = None) -> None:
        if self.exists(layer, table):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(layer, table))

    # -- setup and reset ----------------------------------------------------
    def setup(self) -> None:
        """Create every layer and typed table that does not exist yet; existing data is kept."""
        self._create_empty(RAW, LEDGER, LEDGER_SCHEMA)
        for feed, schema in FEED_SCHEMAS.items():
            self._create_empty(RAW, feed, _with_partition(schema, "file_id"), "file_id")
        for name, schema in SNAPSHOT_SCHEMAS.items():
            self._create_empty(RAW, name, schema)
        self._create_empty(STAGE, "datapoints", _with_partition(STAGED_DATAPOINTS_SCHEMA, "file_id"), "file_id")
        self._create_empty(STAGE, "charges", _with_partition(STAGED_CHARGES_SCHEMA, "file_id"), "file_id")
        self._create_empty(STAGE, WITHDRAWN, WITHDRAWN_SCHEMA)
        for table in (self.price_table, self.coverage_table, self.audit_table):
            if not self._has_path(table.path):
                table.create()
        for table, schema in ((STREAM_STATS, STREAM_STATS_SCHEMA), (ARRIVAL_STATS, ARRIVAL_STATS_SCHEMA),
                              (SEEN_IDS, SEEN_IDS_SCHEMA)):
            if not self.exists(STAGE, table):
                self.spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("feed", "file_no") \
                    .parquet(self.path(STAGE, table))

    def reset_raw(self) -> list[str]:
        """Empty the ledger and the five raw tables that exist, keeping their schemas.

        Staged and final tables are left alone; tables that were never created
        are skipped (nothing is created). Returns the tables emptied.
        """
        emptied = []
        for table in (*RAW_TABLES, LEDGER):
            if not self.exists(RAW, table):
                continue
            schema = self.read(RAW, table).schema
            partition = "file_id" if table in FEED_SCHEMAS else None
            writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
            if partition:
                writer = writer.partitionBy(partition)
            writer.parquet(self.path(RAW, table))
            emptied.append(table)
        return emptied

    # -- ledger ---------------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self.read(RAW, LEDGER)

    def last_files(self) -> dict[str, int]:
        """Largest file number recorded for each feed that has one; status is not consulted."""
        return {r["file_name"]: r["last"] for r in self.ledger().groupBy("file_name").agg(F.max("file_id").alias("last")).collect()}

    def last_file(self, feed: str) -> int:
        """Largest file number recorded for ``feed`` (0 if none)."""
        return self.last_files().get(feed, 0)

    def record_files(self, files: list[tuple[str, int, int]], file_path: str, processed_at: dt.datetime) -> None:
        """Append a ledger row for each feed, file number and row count; the numbers come from the ledger, so they are new."""
        if not files:
            return
        found = F.array(*(F.struct(F.lit(n).alias("file_id"), F.lit(feed).alias("file_name"), F.lit(count).cast("long").alias("row_count")) for feed, n, count in files))
        rows = self.spark.range(1, numPartitions=1).select(F.inline(found)).select(
            "file_id", "file_name", F.lit(file_path).alias("file_path"), F.lit(processed_at).cast("timestamp_ntz").alias("processed_date"),
            F.lit("processed").alias("status"), F.lit(None).cast("string").alias("remarks"), "row_count")
        rows.write.mode("append").parquet(self.path(RAW, LEDGER))

    # -- feed tables ----------------------------------------------------------
    def write_feed_partition(self, feed: str, file_id: int, rows: DataFrame) -> None:
        """Write one file's rows into its own partition, replacing a partial earlier attempt."""
        (rows.withColumn("file_id", F.lit(file_id).cast("int"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id").parquet(self.path(RAW, feed)))

    # -- staged tables --------------------------------------------------------
    def staged(self, table: str, before_file: int | None = None) -> DataFrame:
        """Staged rows, optionally only those staged from files before ``before_file``."""
        rows = self.read(STAGE, table)
        if before_file is not None:
            rows = rows.where(F.col("file_id") < F.lit(before_file))
        return rows.drop("file_id")

    def withdrawn(self) -> DataFrame:
        """``company_id`` of shippers whose contracts are no longer staged."""
        return self.read(STAGE, WITHDRAWN)

    def record_withdrawal(self, company_id: int) -> None:
        """Add a company to the withdrawn ones, once."""
        new = self.spark.range(1).select(F.lit(company_id).cast("int").alias("company_id")).join(self.withdrawn(), "company_id", "left_anti")
        new.coalesce(1).write.mode("append").parquet(self.path(STAGE, WITHDRAWN))

    def empty_staged_file(self, feed: str, file_id: int) -> None:
        """Leave a staged file without rows."""
        self.spark.createDataFrame([], STAGED_SCHEMAS[feed]).write.mode("overwrite").parquet(f"{self.path(STAGE, feed)}/file_id={file_id}")

    def write_file_partitions(self, table: str, rows: DataFrame) -> None:
        """Write per-(feed, file_no) rows of a stage bookkeeping table; reruns replace them."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "file_no")
         .parquet(self.path(STAGE, table)))

    # -- published tables -----------------------------------------------------
    def prices(self) -> DataFrame:
        return self.price_table.read()

    def coverage(self) -> DataFrame:
        return self.coverage_table.read()

    def audit(self) -> DataFrame:
        return self.audit_table.read()
