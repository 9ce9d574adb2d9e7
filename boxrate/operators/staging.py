"""Staging: rename the raw feeds, drop incomplete rows and stage increments.

The contract and charge feeds arrive as numbered files. Staging them file by
file appends only rows whose key has not been staged from an earlier file:

* a contract row is staged unless a row with its ``d_id`` came in an earlier
  file; all complete rows of the first file that carries the id are staged,
  identical copies included;
* a charge line is staged unless a line with its ``(d_id, currency)`` came in
  an earlier file (currency compared exactly).

Processing every file in one batch job gives the same result as processing
them one at a time: a row is staged exactly when its file is the first file
carrying its key among complete rows. That is what the functions below compute,
so a full rebuild and an incremental run agree.

Skew: identical copies are collapsed into one row with a ``copies`` count by a
map-side partial aggregation *before* anything is shuffled by key, so a single
id (or a single group of copies) holding a large share of the feed never lands
whole in one task. The public ``stage_*`` outputs expand the counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.functions.lanes import encode_lane

# Source column -> staged column, in source order.
DATAPOINT_RENAMES = {
    "d_id": "datapoint_id",
    "created": "created_at",
    "origin_pid": "origin_port_id",
    "destination_pid": "destination_port_id",
    "valid_from": "valid_from_date",
    "valid_to": "valid_to_date",
    "company_id": "company_id",
    "supplier_id": "supplier_id",
    "equipment_id": "equipment_id",
}
CHARGE_RENAMES = {"d_id": "datapoint_id", "currency": "currency", "charge_value": "charge_value"}
PORT_RENAMES = {
    "pid": "port_id",
    "code": "port_code",
    "slug": "region_slug",
    "name": "port_name",
    "country": "port_country",
    "country_code": "country_code",
}
REGION_RENAMES = {"slug": "region_slug", "name": "region_name", "parent": "region_parent_slug"}
RATE_RENAMES = {"day": "exchange_rate_date", "currency": "currency", "rate": "rate"}

STAGED_DATAPOINT_COLUMNS = [*DATAPOINT_RENAMES.values(), "lane_id"]
STAGED_CHARGE_COLUMNS = list(CHARGE_RENAMES.values())
STAGED_PORT_COLUMNS = list(PORT_RENAMES.values())

PORT_DUPLICATE_REASON = "Duplicate Port"


def rename(df: DataFrame, mapping: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and rename the mapped source columns, carrying ``keep`` columns along."""
    cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def all_present(columns) -> F.Column:
    """True when every column is non-null. NaN is a value, not a null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times and drop the count."""
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
              .drop("_copy", copies))


# ---------------------------------------------------------------------------
# Contract feed


VERSION_FIELDS = ["lane_id", "company_id", "supplier_id", "equipment_id", "valid_from_date", "valid_to_date", "copies"]


def _with_versions(groups: DataFrame) -> DataFrame:
    """Add ``versions``: every distinct staged row of the same id, with its copy count.

    ``groups`` holds distinct staged rows with a ``copies`` column and must be
    partitioned by ``datapoint_id`` (the window below then adds no shuffle).
    Identical copies are already one entry, so the array holds the distinct
    versions of one contract delivered in the file that first carried it;
    in practice that is a single entry.
    """
    by_id = Window.partitionBy("datapoint_id")
    return groups.withColumn("versions", F.collect_list(F.struct(*VERSION_FIELDS)).over(by_id))


def staged_datapoint_variants(raw_datapoints: DataFrame) -> DataFrame:
    """Distinct staged contract rows with ``copies`` and the id's ``versions``.

    Output columns: the staged contract columns, ``lane_id``, ``copies`` (how
    many identical rows the first file carried) and ``versions`` (see
    ``_with_versions``). The result is hash-partitioned by ``datapoint_id``,
    which the pricing jobs reuse.
    """
    renamed = rename(raw_datapoints, DATAPOINT_RENAMES, keep=("file_no",))
    complete = renamed.where(all_present(DATAPOINT_RENAMES.values()))
    groups = complete.groupBy(*DATAPOINT_RENAMES.values(), "file_no").agg(F.count(F.lit(1)).alias("copies"))
    by_id = Window.partitionBy("datapoint_id")
    first = (groups.withColumn("_first_file", F.min("file_no").over(by_id))
                   .where(F.col("file_no") == F.col("_first_file"))
                   .withColumn("lane_id", encode_lane("origin_port_id", "destination_port_id"))
                   .select(*STAGED_DATAPOINT_COLUMNS, "copies"))
    return _with_versions(first)


def datapoint_variants_from_rows(staged_rows: DataFrame) -> DataFrame:
    """Same shape as ``staged_datapoint_variants`` from an already staged table."""
    groups = (staged_rows.groupBy(*STAGED_DATAPOINT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                         .repartition("datapoint_id"))
    return _with_versions(groups)


def stage_datapoints(raw_datapoints: DataFrame) -> DataFrame:
    """Staged contracts, one row per staged feed row (identical copies repeat)."""
    return expand_copies(staged_datapoint_variants(raw_datapoints).drop("versions")).select(*STAGED_DATAPOINT_COLUMNS)


def raw_lane_rows(raw_datapoints: DataFrame) -> DataFrame:
    """Raw feed rows per (lane, container type): an upper bound on staged rows of the lane.

    Reads three columns and aggregates map-side, so it costs a fraction of
    staging. Staging only removes rows, so no lane has more staged rows.
    """
    return (raw_datapoints.where(F.col("origin_pid").isNotNull() & F.col("destination_pid").isNotNull()
                                 & F.col("equipment_id").isNotNull())
            .groupBy(encode_lane("origin_pid", "destination_pid").alias("lane_id"), "equipment_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def new_datapoints(incoming: DataFrame, staged: DataFrame) -> DataFrame:
    """Complete, renamed rows of an increment whose id is not staged yet.

    ``incoming`` is a raw increment (source columns); ``staged`` the staged
    table. Copies within the increment are all kept.
    """
    renamed = rename(incoming, DATAPOINT_RENAMES, keep=("file_no",))
    complete = renamed.where(all_present(DATAPOINT_RENAMES.values()))
    fresh = complete.join(staged.select("datapoint_id").distinct(), "datapoint_id", "left_anti")
    return fresh.withColumn("lane_id", encode_lane("origin_port_id", "destination_port_id"))


# ---------------------------------------------------------------------------
# Charge feed


def staged_charge_variants(raw_charges: DataFrame) -> DataFrame:
    """Distinct staged charge lines with a ``lines`` count, partitioned by contract.

    Output: ``datapoint_id, currency, charge_value, lines``. The result is
    hash-partitioned by ``datapoint_id`` so that joining it to the staged
    contracts needs no further shuffle.
    """
    renamed = rename(raw_charges, CHARGE_RENAMES, keep=("file_no",))
    complete = renamed.where(all_present(CHARGE_RENAMES.values()))
    groups = (complete.groupBy("datapoint_id", "currency", "charge_value", "file_no")
                      .agg(F.count(F.lit(1)).alias("lines"))
                      .repartition("datapoint_id"))
    by_key = Window.partitionBy("datapoint_id", "currency")
    first = (groups.withColumn("_first_file", F.min("file_no").over(by_key))
                   .where(F.col("file_no") == F.col("_first_file")))
    return first.select("datapoint_id", "currency", "charge_value", "lines")


def charge_variants_from_rows(staged_rows: DataFrame) -> DataFrame:
    """Same shape as ``staged_charge_variants`` from an already staged table."""
    return (staged_rows.groupBy("datapoint_id", "currency", "charge_value")
                       .agg(F.count(F.lit(1)).alias("lines"))
                       .repartition("datapoint_id"))


def stage_charges(raw_charges: DataFrame) -> DataFrame:
    """Staged charge lines, one row per staged line (identical lines repeat)."""
    return expand_copies(staged_charge_variants(raw_charges), "lines").select(*STAGED_CHARGE_COLUMNS)


def charge_sums(charge_variants: DataFrame) -> DataFrame:
    """Sum of staged charge values per (contract, currency).

    Output: ``datapoint_id, currency, value_sum, lines``. NaN values make the
    sum NaN, as they would make each converted line NaN. Input partitioned by
    ``datapoint_id`` stays so: the aggregation adds no shuffle.
    """
    return (charge_variants.groupBy("datapoint_id", "currency")
                           .agg(F.sum(F.col("charge_value") * F.col("lines")).alias("value_sum"),
                                F.sum("lines").alias("lines")))


def new_charges(incoming: DataFrame, staged: DataFrame) -> DataFrame:
    """Complete, renamed lines of an increment whose (id, currency) is not staged yet."""
    renamed = rename(incoming, CHARGE_RENAMES, keep=("file_no",))
    complete = renamed.where(all_present(CHARGE_RENAMES.values()))
    keys = staged.select("datapoint_id", "currency").distinct()
    return complete.join(keys, ["datapoint_id", "currency"], "left_anti")


def late_charge_lines(raw_charges: DataFrame) -> DataFrame:
    """Complete raw charge rows that staging drops as late (source columns, repeats kept).

    A line is late when some line with the same (d_id, currency) came from an
    earlier file. Pre-aggregating identical rows keeps a hot key off one task.
    """
    complete = raw_charges.where(all_present(CHARGE_RENAMES.keys()))
    groups = (complete.groupBy("d_id", "currency", "charge_value", "file_no")
                      .agg(F.count(F.lit(1)).alias("copies")))
    by_key = Window.partitionBy("d_id", "currency")
    late = (groups.withColumn("_first_file", F.min("file_no").over(by_key))
                  .where(F.col("file_no") > F.col("_first_file"))
                  .select("d_id", "currency", "charge_value", "file_no", "copies"))
    return expand_copies(late)


# ---------------------------------------------------------------------------
# Dimensions


def _port_order(nulls_last: bool):
    cols = [c for c in STAGED_PORT_COLUMNS if c != "port_id"]
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc() for c in cols]


def stage_ports(raw_ports: DataFrame) -> DataFrame:
    """Complete port rows, one per port id: the first by (code, slug, name, country, country code).

    Text compares by code point (Spark's binary string order), blanks included;
    values are kept as they are.
    """
    renamed = rename(raw_ports, PORT_RENAMES)
    complete = renamed.where(all_present(STAGED_PORT_COLUMNS))
    w = Window.partitionBy("port_id").orderBy(*_port_order(nulls_last=True))
    return complete.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def quarantine_duplicate_ports(raw_ports: DataFrame) -> DataFrame:
    """Every surplus row of a repeated port id, over all rows (nulls included).

    Rows of one id are ordered by (code, slug, name, country, country code),
    nulls last; all but the first are returned with ``error_reason``. A null
    port id forms no group.
    """
    renamed = rename(raw_ports, PORT_RENAMES).where(F.col("port_id").isNotNull())
    w = Window.partitionBy("port_id").orderBy(*_port_order(nulls_last=True))
    return (renamed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
                   .withColumn("error_reason", F.lit(PORT_DUPLICATE_REASON)))


def stage_regions(raw_regions: DataFrame) -> DataFrame:
    """Regions with a slug and a name; the parent may be null (roots). Repeats kept."""
    return rename(raw_regions, REGION_RENAMES).where(all_present(["region_slug", "region_name"]))


def stage_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Complete rate rows; zero, negative and repeated rates are kept as they are."""
    return rename(raw_rates, RATE_RENAMES).where(all_present(RATE_RENAMES.values()))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named after the raw tables). Each
# constant is a WITH-list of staged relations that the pricing SQL builds on;
# tests compare the DataFrame jobs with queries over these.

STAGED_RELATIONS_SQL = """
dp_complete AS (
  SELECT * FROM datapoints
  WHERE d_id IS NOT NULL AND created IS NOT NULL AND origin_pid IS NOT NULL AND destination_pid IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND company_id IS NOT NULL
    AND supplier_id IS NOT NULL AND equipment_id IS NOT NULL),
dp_first_file AS (SELECT d_id, min(file_no) AS first_file FROM dp_complete GROUP BY d_id),
stage_datapoints AS (
  SELECT c.d_id AS datapoint_id, c.created AS created_at, c.origin_pid AS origin_port_id,
         c.destination_pid AS destination_port_id, c.valid_from AS valid_from_date, c.valid_to AS valid_to_date,
         c.company_id, c.supplier_id, c.equipment_id,
         lpad(CAST(c.origin_pid AS VARCHAR), 4, '0') || '0' || lpad(CAST(c.destination_pid AS VARCHAR), 4, '0')
           AS lane_id
  FROM dp_complete c JOIN dp_first_file f ON c.d_id = f.d_id AND c.file_no = f.first_file),
ch_complete AS (
  SELECT * FROM charges WHERE d_id IS NOT NULL AND currency IS NOT NULL AND charge_value IS NOT NULL),
ch_first_file AS (SELECT d_id, currency, min(file_no) AS first_file FROM ch_complete GROUP BY d_id, currency),
stage_charges AS (
  SELECT c.d_id AS datapoint_id, c.currency, c.charge_value
  FROM ch_complete c JOIN ch_first_file f
    ON c.d_id = f.d_id AND c.currency = f.currency AND c.file_no = f.first_file),
stage_exchange_rates AS (
  SELECT day AS exchange_rate_date, currency, rate FROM exchange_rates
  WHERE day IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL),
stage_ports AS (
  SELECT port_id, port_code, region_slug, port_name, port_country, country_code FROM (
    SELECT pid AS port_id, code AS port_code, slug AS region_slug, name AS port_name, country AS port_country,
           country_code,
           row_number() OVER (PARTITION BY pid ORDER BY code, slug, name, country, country_code) AS rn
    FROM ports
    WHERE pid IS NOT NULL AND code IS NOT NULL AND slug IS NOT NULL AND name IS NOT NULL
      AND country IS NOT NULL AND country_code IS NOT NULL)
  WHERE rn = 1),
stage_regions AS (
  SELECT slug AS region_slug, name AS region_name, parent AS region_parent_slug FROM regions
  WHERE slug IS NOT NULL AND name IS NOT NULL)
"""

STAGE_DATAPOINTS_SQL = "WITH " + STAGED_RELATIONS_SQL + "SELECT * FROM stage_datapoints"
STAGE_CHARGES_SQL = "WITH " + STAGED_RELATIONS_SQL + "SELECT * FROM stage_charges"
STAGE_EXCHANGE_RATES_SQL = "WITH " + STAGED_RELATIONS_SQL + "SELECT * FROM stage_exchange_rates"
STAGE_PORTS_SQL = "WITH " + STAGED_RELATIONS_SQL + "SELECT * FROM stage_ports"
STAGE_REGIONS_SQL = "WITH " + STAGED_RELATIONS_SQL + "SELECT * FROM stage_regions"

QUARANTINE_DUPLICATE_PORTS_SQL = """
SELECT port_id, port_code, region_slug, port_name, port_country, country_code, 'Duplicate Port' AS error_reason
FROM (
  SELECT pid AS port_id, code AS port_code, slug AS region_slug, name AS port_name, country AS port_country,
         country_code,
         row_number() OVER (PARTITION BY pid ORDER BY code ASC NULLS LAST, slug ASC NULLS LAST,
                            name ASC NULLS LAST, country ASC NULLS LAST, country_code ASC NULLS LAST) AS rn
  FROM ports WHERE pid IS NOT NULL)
WHERE rn > 1
"""
