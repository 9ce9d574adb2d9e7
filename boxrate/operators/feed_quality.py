"""Failures of the declared raw-feed checks after each feed file.

Every check is kept as changes per file, which add up to its failures so far: a null
counts from its file on, a repeated id from the file that repeats it, and a charge
without a contract until the contract arrives. Changes of new files add to those of
earlier ones, so no file is read once for every later one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.operators.checks import NOT_NULL, RELATIONSHIPS, UNIQUE
from boxrate.operators.staging import CHARGE_RENAMES, DATAPOINT_RENAMES

CHECK = ["model", "column_name", "check"]


def feed_quality_by_file(datapoints: DataFrame, charges: DataFrame) -> DataFrame:
    """Per file number and check: ``failures`` over all rows up to the file, and ``new_failures`` since the file before.

    Both feeds share the file numbers; each that occurs in either has a row for every
    check. Only missing contracts can have negative ``new_failures``, when they arrive.
    """
    changes = functools.reduce(DataFrame.unionByName, [
        _nulls(datapoints, "raw_datapoints", DATAPOINT_RENAMES), _nulls(charges, "raw_charges", CHARGE_RENAMES), _repeats(datapoints), _orphans(datapoints, charges)])
    files = datapoints.select("file_no").union(charges.select("file_no")).distinct()
    declared = [("raw_datapoints", c, NOT_NULL) for c in DATAPOINT_RENAMES.values()] + [("raw_charges", c, NOT_NULL) for c in CHARGE_RENAMES.values()]
    declared += [("raw_datapoints", "datapoint_id", UNIQUE), ("raw_charges", "datapoint_id", RELATIONSHIPS)]
    every = files.select("file_no", F.inline(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(CHECK, c))) for c in declared))), F.lit(0).cast("long").alias("change"))
    new = changes.unionByName(every).groupBy("file_no", *CHECK).agg(F.sum("change").alias("new_failures"))
    so_far = F.sum("new_failures").over(Window.partitionBy(*CHECK).orderBy("file_no"))
    return new.select("file_no", *CHECK, so_far.alias("failures"), "new_failures")


def _changes(rows: DataFrame, model: str, column: str, check: str) -> DataFrame:
    return rows.select("file_no", F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check"), F.col("change").cast("long").alias("change"))


def _nulls(feed: DataFrame, model: str, renames: dict[str, str]) -> DataFrame:
    counts = feed.groupBy("file_no").agg(*(F.count_if(F.col(source).isNull()).alias(name) for source, name in renames.items()))
    return counts.unpivot("file_no", list(renames.values()), "column_name", "change").select(
        "file_no", F.lit(model).alias("model"), "column_name", F.lit(NOT_NULL).alias("check"), "change")


def _repeats(datapoints: DataFrame) -> DataFrame:
    """One for each id, in the file that brings its second row."""
    counts = datapoints.where("d_id is not null").groupBy("d_id", "file_no").agg(F.count("*").alias("n"))
    # At most one entry per file, or two, however often an id is repeated.
    files = F.sort_array(F.flatten(F.collect_list(F.array_repeat("file_no", F.least("n", F.lit(2)).cast("int")))))
    second = counts.groupBy("d_id").agg(F.get(files, 1).alias("file_no")).where("file_no is not null")
    return _changes(second.groupBy("file_no").agg(F.count("*").alias("change")), "raw_datapoints", "datapoint_id", UNIQUE)


def _orphans(datapoints: DataFrame, charges: DataFrame) -> DataFrame:
    """Charge rows that come before their contract: added in their own file, taken away in the contract's."""
    lines = charges.where("d_id is not null").groupBy("d_id", "file_no").agg(F.count("*").alias("n"))
    first = datapoints.where("d_id is not null").groupBy("d_id").agg(F.min("file_no").alias("contract_file"))
    early = lines.join(first, "d_id", "left").where("contract_file is null or contract_file > file_no")
    moves = F.array(F.struct("file_no", F.col("n").alias("change")), F.struct(F.col("contract_file").alias("file_no"), (-F.col("n")).alias("change")))
    return _changes(early.select(F.inline(moves)).where("file_no is not null").groupBy("file_no").agg(F.sum("change").alias("change")), "raw_charges", "datapoint_id", RELATIONSHIPS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every check over all rows up to each file.

_NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT f.file_no, 'raw_{table}' AS model, '{name}' AS column_name, 'not_null' AS \"check\", count(*) FILTER (WHERE r.file_no IS NOT NULL AND r.{source} IS NULL) AS failures "
    f"FROM files f LEFT JOIN {table} r ON r.file_no <= f.file_no GROUP BY f.file_no"
    for table, renames in (("datapoints", DATAPOINT_RENAMES), ("charges", CHARGE_RENAMES)) for source, name in renames.items())
FEED_QUALITY_BY_FILE_SQL = f"""
WITH files AS (SELECT file_no FROM datapoints UNION SELECT file_no FROM charges),
repeated AS (
  SELECT f.file_no, r.d_id FROM files f JOIN datapoints r ON r.file_no <= f.file_no
  WHERE r.d_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
firsts AS (SELECT d_id, min(file_no) AS file_no FROM datapoints GROUP BY d_id),
orphans AS (
  SELECT f.file_no, c.d_id FROM files f JOIN charges c ON c.file_no <= f.file_no LEFT JOIN firsts p ON p.d_id = c.d_id
  WHERE c.d_id IS NOT NULL AND (p.file_no IS NULL OR p.file_no > f.file_no)),
counted AS (
  {_NULL_COUNTS}
  UNION ALL SELECT f.file_no, 'raw_datapoints', 'datapoint_id', 'unique', count(r.d_id) FROM files f LEFT JOIN repeated r USING (file_no) GROUP BY f.file_no
  UNION ALL SELECT f.file_no, 'raw_charges', 'datapoint_id', 'relationships', count(o.d_id) FROM files f LEFT JOIN orphans o USING (file_no) GROUP BY f.file_no)
SELECT file_no, model, column_name, "check", failures,
       failures - lag(failures, 1, 0) OVER (PARTITION BY model, column_name, "check" ORDER BY file_no) AS new_failures
FROM counted
"""
