"""Read-side lookups over the published daily lane price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.functions.lanes import encode_lane
from boxrate.operators.pricing import LANE_PRICE_COLUMNS, PRICING_RELATIONS_SQL, lane_ports
from boxrate.params import Params

DEFAULT_EQUIPMENT = 2


def trusted_daily_prices(prices: DataFrame) -> DataFrame:
    """Lane prices backed by enough distinct companies and carriers (``dq_ok``)."""
    return prices.where(F.col("dq_ok"))


def busiest_lane(raw_datapoints: DataFrame) -> DataFrame:
    """One row: ``lane_id`` of the (origin, destination) pair with the most feed rows.

    Ties go to the smaller lane id. The aggregation is partial per task, so a hot
    pair costs one counter per task; only the top row leaves the executors.
    """
    pairs = (raw_datapoints.where(F.col("origin_pid").isNotNull() & F.col("destination_pid").isNotNull())
             .groupBy("origin_pid", "destination_pid").count()
             .withColumn("lane_id", encode_lane("origin_pid", "destination_pid")))
    return pairs.orderBy(F.col("count").desc(), F.col("lane_id").asc()).limit(1).select("lane_id")


def prices_for_lane(prices: DataFrame, lane_id: str | None, equipment_id: int = DEFAULT_EQUIPMENT) -> DataFrame:
    """The daily series of one lane (exact text, leading zeros significant) and container type, trusted or not."""
    return prices.where((F.col("equipment_id") == F.lit(equipment_id)) & (F.col("lane_id") == F.lit(lane_id)))


def lane_regions(lane: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Region slugs of the origin and destination ports of a one-row lane frame."""
    ports = lane_ports(stage_ports)
    with_ids = lane.select(F.left("lane_id", F.lit(4)).try_cast("int").alias("o"),
                           F.right("lane_id", F.lit(4)).try_cast("int").alias("d"))
    o = ports.select(F.col("port_id").alias("o"), F.col("region_slug").alias("origin_region_slug"))
    d = ports.select(F.col("port_id").alias("d"), F.col("region_slug").alias("destination_region_slug"))
    return with_ids.join(o, "o").join(d, "d").select("origin_region_slug", "destination_region_slug")


def prices_for_regions(prices: DataFrame, regions: DataFrame | tuple[str, str],
                       equipment_id: int = DEFAULT_EQUIPMENT) -> DataFrame:
    """Lane prices between two region slugs for one container type.

    Slugs match exactly (case and blanks significant): ports of child regions do
    not match and rows are not re-aggregated. ``regions`` is an (origin,
    destination) pair or a one-row frame with ``origin_region_slug`` and
    ``destination_region_slug``.
    """
    same_equipment = prices.where(F.col("equipment_id") == F.lit(equipment_id))
    if isinstance(regions, tuple):
        origin, destination = regions
        return same_equipment.where((F.col("origin_region_slug") == F.lit(origin))
                                    & (F.col("destination_region_slug") == F.lit(destination)))
    pair = F.broadcast(regions.select("origin_region_slug", "destination_region_slug").limit(1))
    return same_equipment.join(pair, ["origin_region_slug", "destination_region_slug"]).select(*LANE_PRICE_COLUMNS)


def trusted_days(prices: DataFrame) -> DataFrame:
    """Days with at least one trusted lane price."""
    return trusted_daily_prices(prices).select("estimation_date").distinct()


def trusted_day_counts(prices: DataFrame, prefix: str = "") -> DataFrame:
    """Per day with trusted rows: distinct lanes, container types, origins and destinations.

    The distinct sets are bounded by the lane and port universe (lanes are
    fixed port pairs), so sets replace four ``count_distinct`` that would
    expand every row four times.
    """
    def n(c: str):
        return F.size(F.collect_set(c)).cast("int")

    names = (("lanes", "lane_id"), ("equipment_types", "equipment_id"), ("origin_ports", "origin_port_id"),
             ("destination_ports", "destination_port_id"))
    return (trusted_daily_prices(prices).groupBy("estimation_date")
            .agg(*[n(c).alias(prefix + name) for name, c in names]))


def untrusted_lane_reasons(prices_with_coverage: DataFrame, params: Params) -> DataFrame:
    """Per day: how many lane prices fail the company threshold, the carrier one, or both."""
    low_c = F.col("company_coverage") < F.lit(params.company_coverage_ok)
    low_s = F.col("supplier_coverage") < F.lit(params.supplier_coverage_ok)
    return prices_with_coverage.groupBy("estimation_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("dq_ok")).alias("trusted_rows"),
        F.count_if(low_c & ~low_s).alias("companies_only"),
        F.count_if(~low_c & low_s).alias("suppliers_only"),
        F.count_if(low_c & low_s).alias("both"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default parameters).

_BUSIEST_LANE_SQL = """
busiest_lane AS (
  SELECT lpad(CAST(origin_pid AS VARCHAR), 4, '0') || '0' || lpad(CAST(destination_pid AS VARCHAR), 4, '0') AS lane_id
  FROM datapoints WHERE origin_pid IS NOT NULL AND destination_pid IS NOT NULL
  GROUP BY origin_pid, destination_pid ORDER BY count(*) DESC, lane_id LIMIT 1),
busiest_regions AS (
  SELECT o.region_slug AS origin_region_slug, d.region_slug AS destination_region_slug
  FROM busiest_lane b
  JOIN stage_ports o ON o.port_id = TRY_CAST(left(b.lane_id, 4) AS INTEGER)
  JOIN stage_ports d ON d.port_id = TRY_CAST(right(b.lane_id, 4) AS INTEGER))
"""
LOOKUP_RELATIONS_SQL = PRICING_RELATIONS_SQL + "," + _BUSIEST_LANE_SQL

TRUSTED_DAILY_PRICES_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM daily_lane_prices WHERE dq_ok"
PRICES_FOR_LANE_SQL = ("WITH " + LOOKUP_RELATIONS_SQL + "SELECT p.* FROM daily_lane_prices p "
                       "WHERE p.equipment_id = 2 AND p.lane_id IN (SELECT lane_id FROM busiest_lane)")
PRICES_FOR_REGIONS_SQL = ("WITH " + LOOKUP_RELATIONS_SQL + "SELECT p.* FROM daily_lane_prices p JOIN busiest_regions b "
                          "ON p.origin_region_slug = b.origin_region_slug "
                          "AND p.destination_region_slug = b.destination_region_slug WHERE p.equipment_id = 2")
TRUSTED_DAYS_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT DISTINCT estimation_date FROM daily_lane_prices WHERE dq_ok"
TRUSTED_DAY_COUNTS_SQL = "WITH " + PRICING_RELATIONS_SQL + """
SELECT estimation_date, count(DISTINCT lane_id)::INTEGER AS lanes, count(DISTINCT equipment_id)::INTEGER AS equipment_types,
       count(DISTINCT origin_port_id)::INTEGER AS origin_ports,
       count(DISTINCT destination_port_id)::INTEGER AS destination_ports
FROM daily_lane_prices WHERE dq_ok GROUP BY estimation_date
"""
UNTRUSTED_LANE_REASONS_SQL = "WITH " + PRICING_RELATIONS_SQL + """
SELECT p.estimation_date, count(*) AS total_rows, count(*) FILTER (WHERE p.dq_ok) AS trusted_rows,
       count(*) FILTER (WHERE c.company_coverage < 5 AND c.supplier_coverage >= 2) AS companies_only,
       count(*) FILTER (WHERE c.company_coverage >= 5 AND c.supplier_coverage < 2) AS suppliers_only,
       count(*) FILTER (WHERE c.company_coverage < 5 AND c.supplier_coverage < 2) AS "both"
FROM daily_lane_prices p JOIN lane_coverage c USING (estimation_date, lane_id, equipment_id)
GROUP BY p.estimation_date
"""
