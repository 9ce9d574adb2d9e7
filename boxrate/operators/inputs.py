"""The staged inputs every pricing job reads, built from raw tables or stored staged tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.operators import staging
from boxrate.sources.tables import FeedTables


@dataclass(frozen=True)
class StagedInputs:
    """Staged contracts and charges in their compact form, plus staged dimensions.

    * ``datapoints``: distinct staged contract rows with ``copies`` and
      ``versions`` (``staging.staged_datapoint_variants``), partitioned by id;
    * ``charges``: distinct staged charge lines with a ``lines`` count,
      partitioned by contract id;
    * ``rates``, ``ports``, ``regions``: the staged dimensions;
    * ``lane_rows``: optional ``(lane_id, equipment_id, rows)``, an upper bound
      on the staged rows of each lane and container type, read cheaply from
      the raw feed (no staging needed) to spot hot lanes.
    """

    datapoints: DataFrame
    charges: DataFrame
    rates: DataFrame
    ports: DataFrame
    regions: DataFrame
    lane_rows: DataFrame | None = None

    @classmethod
    def from_raw(cls, raw: FeedTables) -> "StagedInputs":
        """Stage every feed file at once (equal to staging them one by one)."""
        return cls(
            datapoints=staging.staged_datapoint_variants(raw.datapoints),
            charges=staging.staged_charge_variants(raw.charges),
            rates=staging.stage_exchange_rates(raw.exchange_rates),
            ports=staging.stage_ports(raw.ports),
            regions=staging.stage_regions(raw.regions),
            lane_rows=staging.raw_lane_rows(raw.datapoints),
        )

    @classmethod
    def from_staged(cls, stage_datapoints: DataFrame, stage_charges: DataFrame, stage_rates: DataFrame,
                    stage_ports: DataFrame, stage_regions: DataFrame) -> "StagedInputs":
        """Wrap stored staged tables (one row per staged row) for the pricing jobs."""
        return cls(
            datapoints=staging.datapoint_variants_from_rows(stage_datapoints),
            charges=staging.charge_variants_from_rows(stage_charges),
            rates=stage_rates,
            ports=stage_ports,
            regions=stage_regions,
            lane_rows=stage_datapoints.groupBy("lane_id", "equipment_id").agg(F.count(F.lit(1)).alias("rows")),
        )
