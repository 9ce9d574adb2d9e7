"""Port networks: connected components of contracted lanes and cheapest transshipment routes.

Both are iterative graph walks written as joins and aggregations. The graphs
are built from the feeds by Spark, but their size is bounded by the port
universe (ports and lanes are fixed sets that do not grow with the number of
contracts), so the number of rounds is bounded by the graph's diameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.operators.iterate import cut_lineage
from boxrate.operators.pricing import PRICING_RELATIONS_SQL


def lane_edges(stage_datapoints: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Undirected edges (both directions) between distinct staged ports joined by a staged contract."""
    ports = stage_ports.select(F.col("port_id").cast("long").alias("p")).distinct()
    pairs = (stage_datapoints.select(F.col("origin_port_id").alias("a"), F.col("destination_port_id").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    both = (pairs.join(ports.withColumnRenamed("p", "a"), "a").join(ports.withColumnRenamed("p", "b"), "b"))
    return both.select("a", "b").unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def port_network_components(stage_datapoints: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Each staged port with the smallest port id of its connected component and the component size.

    Min-label propagation: every round each port takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    nodes = stage_ports.select(F.col("port_id").cast("long").alias("port_id")).distinct()
    edges = cut_lineage(lane_edges(stage_datapoints, stage_ports))
    labels = cut_lineage(nodes.select("port_id", F.col("port_id").alias("component_id")))
    while True:
        offered = (edges.join(labels.withColumnRenamed("port_id", "a"), "a")
                   .select(F.col("b").alias("port_id"), F.col("component_id").alias("offer")))
        best = offered.groupBy("port_id").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "port_id", "left")
                   .select("port_id", F.least("component_id", F.coalesce("offer", "component_id")).alias("component_id"),
                           (F.col("offer") < F.col("component_id")).alias("_changed")))
        updated = cut_lineage(updated)
        labels = updated.select("port_id", "component_id")
        if updated.where(F.col("_changed")).isEmpty():
            break
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("port_id", "component_id", "component_size")


def cheapest_routes(edges: DataFrame) -> DataFrame:
    """Least-cost directed paths between every pair of distinct connected nodes.

    ``edges`` has ``src, dst, weight`` with positive weights. Each round
    extends the best known paths by one edge and keeps, per pair, the least
    cost and then the fewest legs, until no pair improves (Bellman-Ford over
    all sources at once).
    """
    e = cut_lineage(edges.where((F.col("src") != F.col("dst")) & (F.col("weight") > 0))
                    .groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    best = cut_lineage(e.select(F.col("src").alias("origin"), F.col("dst").alias("destination"),
                                F.col("weight").alias("cost"), F.lit(1).alias("legs")))
    frontier = best
    while True:
        extended = (frontier.join(e, frontier.destination == e.src)
                    .where(F.col("origin") != F.col("dst"))
                    .select("origin", F.col("dst").alias("destination"),
                            (F.col("cost") + F.col("weight")).alias("cost"), (F.col("legs") + 1).alias("legs")))
        cand = extended.groupBy("origin", "destination").agg(F.min(F.struct("cost", "legs")).alias("c")) \
            .select("origin", "destination", "c.cost", "c.legs")
        joined = cand.join(best.select("origin", "destination", F.col("cost").alias("old_cost"),
                                       F.col("legs").alias("old_legs")), ["origin", "destination"], "left")
        better = (F.col("old_cost").isNull() | (F.col("cost") < F.col("old_cost"))
                  | ((F.col("cost") == F.col("old_cost")) & (F.col("legs") < F.col("old_legs"))))
        improved = cut_lineage(joined.where(better).select("origin", "destination", "cost", "legs"))
        if improved.isEmpty():
            break
        best = cut_lineage(best.join(improved.select("origin", "destination"), ["origin", "destination"], "left_anti")
                           .unionByName(improved))
        frontier = improved
    return best


ROUTE_DAY = dt.date(2021, 3, 1)
ROUTE_EQUIPMENT = 2


def cheapest_route_prices(trusted: DataFrame, day: dt.date = ROUTE_DAY, equipment_id: int = ROUTE_EQUIPMENT) -> DataFrame:
    """Cheapest chain of trusted lanes between every pair of ports on one day, with transshipment."""
    edges = (trusted.where((F.col("estimation_date") == F.lit(day)) & (F.col("equipment_id") == F.lit(equipment_id))
                           & (F.col("median_charge_usd") > 0) & ~F.isnan("median_charge_usd"))
             .select(F.col("origin_port_id").alias("src"), F.col("destination_port_id").alias("dst"),
                     F.col("median_charge_usd").alias("weight")))
    routes = cheapest_routes(edges)
    return routes.select(F.col("origin").cast("int").alias("origin_port_id"),
                         F.col("destination").cast("int").alias("destination_port_id"),
                         F.col("cost").alias("cost_usd"), F.col("legs").cast("int").alias("legs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

PORT_NETWORK_COMPONENTS_SQL = "WITH RECURSIVE " + PRICING_RELATIONS_SQL + """,
nodes AS (SELECT port_id FROM stage_ports),
e AS (SELECT DISTINCT origin_port_id AS a, destination_port_id AS b FROM stage_datapoints
      WHERE origin_port_id <> destination_port_id
        AND origin_port_id IN (SELECT port_id FROM nodes) AND destination_port_id IN (SELECT port_id FROM nodes)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(port_id, other) AS (SELECT port_id, port_id FROM nodes UNION SELECT r.port_id, u.b FROM reach r JOIN u ON u.a = r.other),
comp AS (SELECT port_id, min(other) AS component_id FROM reach GROUP BY port_id)
SELECT port_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
