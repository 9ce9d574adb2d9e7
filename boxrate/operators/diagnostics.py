"""Feed and staging diagnostics: what the pricing jobs drop, double or cannot convert.

Each function explains one way a raw feed row fails to reach a price as
expected: inverted validity, ports or regions that do not resolve, missing or
conflicting exchange rates, currency texts that match nothing, orphan and late
charge lines, re-sent contracts and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.functions.dates import clip_to_range, days_between
from boxrate.functions.lanes import lane_destination, lane_origin
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.joins import broadcast_bounded, broadcast_if_small
from boxrate.operators.pricing import PRICING_RELATIONS_SQL, lane_ports
from boxrate.operators.staging import (
    CHARGE_RENAMES,
    STAGED_DATAPOINT_COLUMNS,
    STAGED_RELATIONS_SQL,
    expand_copies,
    all_present,
    late_charge_lines,
)
from boxrate.params import Params


def inverted_validity_contracts(staged: StagedInputs) -> DataFrame:
    """Staged contract rows whose validity ends before it starts (copies repeat)."""
    inv = staged.datapoints.where(F.col("valid_to_date") < F.col("valid_from_date"))
    out = inv.select("datapoint_id", "valid_from_date", "valid_to_date",
                     F.datediff("valid_from_date", "valid_to_date").cast("int").alias("days_inverted"), "copies")
    return expand_copies(out)


def unknown_port_lanes(totals: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Lanes with priced contract-days whose origin or destination is not a staged port."""
    per_lane = totals.groupBy("lane_id").agg(F.count(F.lit(1)).alias("contract_days"))
    ports = broadcast_bounded(lane_ports(stage_ports).select("port_id"))
    decoded = per_lane.withColumns({"origin_port_id": lane_origin("lane_id"),
                                    "destination_port_id": lane_destination("lane_id")})
    o_known = decoded.join(ports.select(F.col("port_id").alias("origin_port_id"), F.lit(True).alias("o_ok")),
                           "origin_port_id", "left")
    both = o_known.join(ports.select(F.col("port_id").alias("destination_port_id"), F.lit(True).alias("d_ok")),
                        "destination_port_id", "left")
    o_miss = F.col("o_ok").isNull()
    d_miss = F.col("d_ok").isNull()
    missing = (F.when(o_miss & d_miss, F.lit("both")).when(o_miss, F.lit("origin"))
                .when(d_miss, F.lit("destination")))
    return (both.withColumn("missing", missing).where(F.col("missing").isNotNull())
                .select("lane_id", "origin_port_id", "destination_port_id", "missing", "contract_days"))


def dangling_port_regions(stage_ports: DataFrame, stage_regions: DataFrame) -> DataFrame:
    """Staged ports whose region is unknown, and staged regions whose parent is unknown."""
    slugs = broadcast_if_small(stage_regions.select("region_slug").distinct())
    ports = (stage_ports.join(slugs, "region_slug", "left_anti")
             .select(F.lit("port").alias("kind"), F.col("port_id").cast("string").alias("item"),
                     F.col("region_slug").alias("missing_slug")))
    parents = (stage_regions.where(F.col("region_parent_slug").isNotNull())
               .select("region_slug", "region_parent_slug").distinct())
    regions = (parents.join(slugs.select(F.col("region_slug").alias("region_parent_slug")),
                            "region_parent_slug", "left_anti")
               .select(F.lit("region").alias("kind"), F.col("region_slug").alias("item"),
                       F.col("region_parent_slug").alias("missing_slug")))
    return ports.unionByName(regions)


def missing_exchange_rates(staged: StagedInputs, params: Params) -> DataFrame:
    """(currency, day) pairs of the range where a charged currency has no staged rate.

    Each distinct currency text is expanded over the range's days with
    ``sequence`` (no join), then rated days are removed with an anti join.
    """
    # A reversed range has no days, but ``sequence`` would count down.
    currencies = staged.charges.where(F.lit(params.start_date) <= F.lit(params.end_date)).select("currency").distinct()
    days = currencies.select("currency", F.explode(F.sequence(F.lit(params.start_date), F.lit(params.end_date)))
                             .alias("missing_day"))
    have = broadcast_if_small(
        staged.rates.where(F.col("exchange_rate_date").between(F.lit(params.start_date), F.lit(params.end_date)))
        .select("currency", F.col("exchange_rate_date").alias("missing_day")).distinct())
    return days.join(have, ["currency", "missing_day"], "left_anti")


def feed_file_gaps(feed_files: DataFrame) -> DataFrame:
    """Per sender and feed, each unbroken run of missing file numbers below the largest received one.

    Batch ingest takes files strictly in order from 1, so the first missing number
    holds back every later file. Log rows without a sender, feed or number are left out.
    """
    received = feed_files.where("file_no >= 1 and sender_id is not null and feed is not null").select(
        "sender_id", "feed", "file_no").distinct()
    before = F.lag("file_no", 1, 0).over(Window.partitionBy("sender_id", "feed").orderBy("file_no"))
    return (received.withColumn("before", before).where("file_no > before + 1")
            .select("sender_id", "feed", (F.col("before") + 1).cast("int").alias("first_missing"),
                    (F.col("file_no") - 1).cast("int").alias("last_missing")))


def unpriced_contract_days(staged: StagedInputs, params: Params) -> DataFrame:
    """Contract-days whose total is partial or missing because some lines have no rate that day."""
    contracts = clip_to_range(staged.datapoints, params.start_date, params.end_date,
                              "valid_from_date", "valid_to_date")
    per_currency = staged.charges.groupBy("datapoint_id", "currency").agg(F.sum("lines").alias("n"))
    lines = per_currency.groupBy("datapoint_id").agg(F.collect_list(F.struct("currency", "n")).alias("currencies"), F.sum("n").alias("lines"))
    # One row per day of the range.
    rated = broadcast_bounded(
        staged.rates.where(F.col("exchange_rate_date").between(F.lit(params.start_date), F.lit(params.end_date)))
        .groupBy(F.col("exchange_rate_date").alias("estimation_date")).agg(F.collect_set("currency").alias("rated")))
    days = (contracts.select("datapoint_id", "copies", "day_lo", "day_hi").join(lines, "datapoint_id")
            .withColumn("estimation_date", F.explode(days_between("day_lo", "day_hi"))).join(rated, "estimation_date", "left"))
    unrated = F.aggregate("currencies", F.lit(0).cast("long"), lambda n, c: n + F.when(
        F.array_contains("rated", c["currency"]), F.lit(0)).otherwise(c["n"]))
    out = (days.withColumn("unrated_lines", unrated).where(F.col("unrated_lines") >= 1)
           .select("estimation_date", "datapoint_id", "lines", "unrated_lines",
                   (F.col("unrated_lines") == F.col("lines")).alias("fully_unpriced"), "copies"))
    return expand_copies(out)


def charge_line_groups(raw_charges: DataFrame) -> DataFrame:
    """Complete raw charge lines summed per (d_id, currency, file_no), pre-aggregated map-side."""
    complete = raw_charges.where(all_present(CHARGE_RENAMES.keys()))
    return (complete.groupBy("d_id", "currency", "file_no")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("charge_value").alias("s")))


def incremental_vs_rebuild_diff(raw_charges: DataFrame) -> DataFrame:
    """Per (contract, currency): where file-by-file staging differs from staging all files at once."""
    groups = charge_line_groups(raw_charges)
    per_key = groups.groupBy("d_id", "currency").agg(
        F.min_by(F.struct("n", "s"), "file_no").alias("first"),
        F.sum("n").alias("rebuild_lines"),
        F.sum("s").alias("rebuild_sum"),
    )
    return (per_key.where(F.col("first.n") != F.col("rebuild_lines"))
            .select(F.col("d_id").alias("datapoint_id"), "currency",
                    F.col("first.n").alias("incremental_lines"), "rebuild_lines",
                    F.col("first.s").alias("incremental_sum"), "rebuild_sum"))


def conflicting_exchange_rates(stage_rates: DataFrame) -> DataFrame:
    """(day, currency) pairs with two or more staged rate rows."""
    return (stage_rates.groupBy("exchange_rate_date", "currency")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("rate").alias("distinct_rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .where(F.col("rows") >= 2))


def normalize_currency(c) -> F.Column:
    """Currency text with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_currency_codes(staged: StagedInputs) -> DataFrame:
    """Charged currency texts that match no rate currency exactly, and whether normalizing would."""
    per_currency = staged.charges.groupBy("currency").agg(F.sum("lines").cast("long").alias("lines"))
    rate_ccy = broadcast_if_small(staged.rates.select("currency").distinct())
    unmatched = per_currency.join(rate_ccy, "currency", "left_anti").withColumn("normalized",
                                                                                 normalize_currency(F.col("currency")))
    norm_hits = rate_ccy.select(F.col("currency").alias("normalized"), F.lit(True).alias("would_match"))
    return (unmatched.join(norm_hits, "normalized", "left")
            .select("currency", "lines", "normalized", F.coalesce("would_match", F.lit(False)).alias("would_match")))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows per column of each table (one aggregation per table, then unpivoted)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        counts = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(counts.selectExpr(f"'{name}' AS table_name",
                                       f"stack({len(df.columns)}, {stack}) AS (column_name, null_rows)",
                                       "__total AS total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


DUPLICATE_KEY_COLUMNS = (("datapoints", "d_id"), ("ports", "pid"), ("ports", "code"), ("regions", "slug"))


def duplicate_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur in more than one row of the raw inputs."""
    parts = []
    for table, column in DUPLICATE_KEY_COLUMNS:
        df = tables[table]
        parts.append(df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                             "n_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_charges(raw_datapoints: DataFrame, raw_charges: DataFrame) -> DataFrame:
    """Charge rows whose non-null contract id appears in no contract row of any file."""
    ids = raw_datapoints.where(F.col("d_id").isNotNull()).select("d_id").distinct()
    return raw_charges.where(F.col("d_id").isNotNull()).join(ids, "d_id", "left_anti") \
        .select("d_id", "currency", "charge_value", "file_no")


def resent_datapoints(raw_datapoints: DataFrame) -> DataFrame:
    """Contract ids delivered in two or more feed files, and whether the copies differ.

    Rows are first collapsed per distinct content (map-side), so a contract
    re-sent many times costs one row per distinct version.
    """
    content = [c for c in raw_datapoints.columns if c not in ("file_no",)]
    versions = (raw_datapoints.where(F.col("d_id").isNotNull()).groupBy(*content)
                .agg(F.count(F.lit(1)).alias("n"), F.min("file_no").alias("lo"), F.max("file_no").alias("hi")))
    per_id = versions.groupBy("d_id").agg(F.min("lo").alias("first_file"), F.max("hi").alias("last_file"),
                                          F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return (per_id.where(F.col("first_file") != F.col("last_file"))
            .select("d_id", "first_file", "last_file", F.col("copies").cast("long"),
                    (F.col("versions") > 1).alias("changed")))


def lost_late_charges(raw_charges: DataFrame) -> DataFrame:
    """Complete charge rows that incremental staging drops as late (repeats kept)."""
    return late_charge_lines(raw_charges)


def duplicate_charge_lines(raw_charges: DataFrame) -> DataFrame:
    """Charge rows repeated identically (nulls equal, NaN equal) within one file."""
    return (raw_charges.groupBy("d_id", "currency", "charge_value", "file_no")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default parameters).

INVERTED_VALIDITY_CONTRACTS_SQL = "WITH " + STAGED_RELATIONS_SQL + """
SELECT datapoint_id, valid_from_date, valid_to_date, (valid_from_date - valid_to_date)::INTEGER AS days_inverted
FROM stage_datapoints WHERE valid_to_date < valid_from_date
"""
UNKNOWN_PORT_LANES_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
per_lane AS (SELECT lane_id, TRY_CAST(left(lane_id, 4) AS INTEGER) AS o, TRY_CAST(right(lane_id, 4) AS INTEGER) AS d,
                    count(*) AS contract_days FROM daily_contract_totals GROUP BY lane_id),
flags AS (SELECT *, o NOT IN (SELECT port_id FROM stage_ports WHERE port_id IS NOT NULL) OR o IS NULL AS om,
                    d NOT IN (SELECT port_id FROM stage_ports WHERE port_id IS NOT NULL) OR d IS NULL AS dm
          FROM per_lane)
SELECT lane_id, o AS origin_port_id, d AS destination_port_id,
       CASE WHEN om AND dm THEN 'both' WHEN om THEN 'origin' ELSE 'destination' END AS missing, contract_days
FROM flags WHERE om OR dm
"""
DANGLING_PORT_REGIONS_SQL = "WITH " + STAGED_RELATIONS_SQL + """
SELECT 'port' AS kind, CAST(port_id AS VARCHAR) AS item, region_slug AS missing_slug FROM stage_ports
WHERE region_slug NOT IN (SELECT region_slug FROM stage_regions)
UNION ALL
SELECT DISTINCT 'region' AS kind, region_slug AS item, region_parent_slug AS missing_slug FROM stage_regions
WHERE region_parent_slug IS NOT NULL AND region_parent_slug NOT IN (SELECT region_slug FROM stage_regions)
"""
MISSING_EXCHANGE_RATES_SQL = "WITH " + PRICING_RELATIONS_SQL + """
SELECT c.currency, s.estimation_date AS missing_day
FROM (SELECT DISTINCT currency FROM stage_charges) c, date_spine s
WHERE NOT EXISTS (SELECT 1 FROM stage_exchange_rates r
                  WHERE r.currency = c.currency AND r.exchange_rate_date = s.estimation_date)
"""
UNPRICED_CONTRACT_DAYS_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
cd AS (SELECT d.estimation_date, s.datapoint_id, row_number() OVER () AS rid
       FROM date_spine d JOIN stage_datapoints s ON d.estimation_date BETWEEN s.valid_from_date AND s.valid_to_date),
per AS (
  SELECT cd.rid, cd.estimation_date, cd.datapoint_id, count(*) AS lines,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stage_exchange_rates r WHERE r.currency = c.currency
                                            AND r.exchange_rate_date = cd.estimation_date)) AS unrated_lines
  FROM cd JOIN stage_charges c ON c.datapoint_id = cd.datapoint_id
  GROUP BY cd.rid, cd.estimation_date, cd.datapoint_id)
SELECT estimation_date, datapoint_id, lines, unrated_lines, unrated_lines = lines AS fully_unpriced
FROM per WHERE unrated_lines >= 1
"""
INCREMENTAL_VS_REBUILD_DIFF_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
inc AS (SELECT datapoint_id, currency, count(*) AS n, sum(charge_value) AS s FROM stage_charges GROUP BY ALL),
reb AS (SELECT d_id AS datapoint_id, currency, count(*) AS n, sum(charge_value) AS s FROM ch_complete GROUP BY ALL)
SELECT r.datapoint_id, r.currency, i.n AS incremental_lines, r.n AS rebuild_lines,
       i.s AS incremental_sum, r.s AS rebuild_sum
FROM reb r JOIN inc i USING (datapoint_id, currency) WHERE i.n <> r.n
"""
CONFLICTING_EXCHANGE_RATES_SQL = "WITH " + STAGED_RELATIONS_SQL + """
SELECT exchange_rate_date, currency, count(*) AS "rows", count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM stage_exchange_rates GROUP BY exchange_rate_date, currency HAVING count(*) >= 2
"""
UNMATCHED_CURRENCY_CODES_SQL = "WITH " + STAGED_RELATIONS_SQL + """
SELECT currency, count(*) AS lines, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS normalized,
       upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) IN (SELECT currency FROM stage_exchange_rates
                                                                  WHERE currency IS NOT NULL) AS would_match
FROM stage_charges WHERE currency NOT IN (SELECT currency FROM stage_exchange_rates)
GROUP BY currency
"""
ORPHAN_CHARGES_SQL = """
SELECT d_id, currency, charge_value, file_no FROM charges c
WHERE d_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM datapoints d WHERE d.d_id = c.d_id)
"""
RESENT_DATAPOINTS_SQL = """
SELECT d_id, min(file_no) AS first_file, max(file_no) AS last_file, count(*) AS copies,
       count(DISTINCT (created, origin_pid, destination_pid, valid_from, valid_to, company_id, supplier_id,
                       equipment_id)) > 1 AS changed
FROM datapoints WHERE d_id IS NOT NULL GROUP BY d_id HAVING count(DISTINCT file_no) >= 2
"""
LOST_LATE_CHARGES_SQL = "WITH " + STAGED_RELATIONS_SQL + """
SELECT c.d_id, c.currency, c.charge_value, c.file_no
FROM ch_complete c JOIN ch_first_file f ON c.d_id = f.d_id AND c.currency = f.currency
WHERE c.file_no > f.first_file
"""
DUPLICATE_CHARGE_LINES_SQL = """
SELECT d_id, currency, charge_value, file_no, count(*) AS copies
FROM charges GROUP BY d_id, currency, charge_value, file_no HAVING count(*) > 1
"""
DUPLICATE_VALUES_SQL = """
SELECT 'datapoints' AS table_name, 'd_id' AS column_name, CAST(d_id AS VARCHAR) AS value, count(*) AS n_records
FROM datapoints WHERE d_id IS NOT NULL GROUP BY d_id HAVING count(*) > 1
UNION ALL
SELECT 'ports', 'pid', CAST(pid AS VARCHAR), count(*) FROM ports WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) > 1
UNION ALL
SELECT 'ports', 'code', code, count(*) FROM ports WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'regions', 'slug', slug, count(*) FROM regions WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
"""


def _null_counts_sql() -> str:
    columns = {
        "datapoints": ["d_id", "created", "origin_pid", "destination_pid", "valid_from", "valid_to", "company_id",
                       "supplier_id", "equipment_id", "file_no"],
        "charges": ["d_id", "currency", "charge_value", "file_no"],
        "exchange_rates": ["day", "currency", "rate"],
        "ports": ["pid", "code", "slug", "name", "country", "country_code"],
        "regions": ["slug", "name", "parent"],
    }
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
             f"count(*) AS total_rows FROM {t}" for t, cols in columns.items() for c in cols]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()

FEED_FILE_GAPS_SQL = """
WITH received AS (SELECT DISTINCT sender_id, feed, file_no FROM feed_files
                  WHERE sender_id IS NOT NULL AND feed IS NOT NULL AND file_no IS NOT NULL),
missing AS (SELECT sender_id, feed, unnest(range(1, max(file_no))) AS n FROM received GROUP BY sender_id, feed),
runs AS (SELECT m.sender_id, m.feed, m.n, m.n - row_number() OVER (PARTITION BY m.sender_id, m.feed ORDER BY m.n) AS run
         FROM missing m ANTI JOIN received r ON r.sender_id = m.sender_id AND r.feed = m.feed AND r.file_no = m.n)
SELECT sender_id, feed, min(n)::INTEGER AS first_missing, max(n)::INTEGER AS last_missing
FROM runs GROUP BY sender_id, feed, run
"""
