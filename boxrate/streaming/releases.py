"""Senders' files released in number order as their arrivals stream in.

A file may be loaded once it and all files with lower numbers of its feed have arrived.
Spark's state keeps the first arrival of each file; whatever is new or earlier in a
batch is added to a table of arrivals. A batch that is repeated after a stop writes its
own part of that table again, and the earliest time counts, so the result doesn't
depend on the order or the portions in which the log was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE = ["sender_id", "feed", "file_no"]
ARRIVALS = "sender_id long, feed string, file_no int, received_at timestamp_ntz, batch long"


def arrival_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries as a stream of the Parquet files in ``folder``."""
    return spark.readStream.schema("sender_id long, feed string, file_no int, received_at timestamp_ntz").parquet(folder)


def follow_arrivals(log: DataFrame, arrivals: str, checkpoint: str) -> None:
    """Add all entries that wait in ``log`` to the table at ``arrivals``, then stop.

    Entries with a null or a number below 1 are left out.
    """
    complete = log.where("sender_id is not null and feed is not null and file_no >= 1 and received_at is not null")
    first = complete.groupBy(*FILE).agg(F.min("received_at").alias("received_at"))

    def add(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrivals}/batch={number}")

    query = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(add).start()
    query.awaitTermination()


def released_files(arrivals: DataFrame) -> DataFrame:
    """Files with all earlier ones of their feed there: when each arrived, and when the last of them did."""
    first = arrivals.groupBy(*FILE).agg(F.min("received_at").alias("received_at"))
    in_order = Window.partitionBy("sender_id", "feed").orderBy("file_no")
    # Numbers start at 1 and don't repeat, so the n-th file has number n as long as none is missing.
    counted = first.withColumns({"place": F.row_number().over(in_order), "released_at": F.max("received_at").over(in_order)})
    return counted.where("place = file_no").drop("place")


def release_files_in_order(spark: SparkSession, log_folder: str, arrivals: str, checkpoint: str) -> DataFrame:
    """Follow the log as far as it goes, and return every file that is released by now."""
    # The table exists even if nothing has arrived yet.
    spark.createDataFrame([], ARRIVALS.removesuffix(", batch long")).write.mode("ignore").parquet(f"{arrivals}/batch=-1")
    follow_arrivals(arrival_log(spark, log_folder), arrivals, checkpoint)
    return released_files(spark.read.schema(ARRIVALS).parquet(arrivals))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): a file is released if as many files have arrived up to it as its number says.

RELEASE_FILES_IN_ORDER_SQL = """
WITH first_arrivals AS (
  SELECT sender_id, feed, file_no, min(received_at) AS received_at FROM feed_files
  WHERE sender_id IS NOT NULL AND feed IS NOT NULL AND file_no >= 1 AND received_at IS NOT NULL GROUP BY ALL)
SELECT a.sender_id, a.feed, a.file_no, any_value(a.received_at) AS received_at, max(b.received_at) AS released_at
FROM first_arrivals a JOIN first_arrivals b ON b.sender_id = a.sender_id AND b.feed = a.feed AND b.file_no <= a.file_no
GROUP BY a.sender_id, a.feed, a.file_no HAVING count(*) = a.file_no
"""
