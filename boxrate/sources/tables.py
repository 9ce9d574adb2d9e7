"""Lazy readers for the five input tables of the price feeds.

Each table is one Parquet file (or folder) named after the table. Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("datapoints", "charges", "exchange_rates", "ports", "regions")


def table_path(folder: str, name: str) -> str:
    """Path of ``name`` inside ``folder``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class FeedTables:
    """The raw inputs: contract feed, charge feed, rates, ports and regions."""

    datapoints: DataFrame
    charges: DataFrame
    exchange_rates: DataFrame
    ports: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FeedTables":
        return cls(*(read_table(spark, folder, name) for name in TABLE_NAMES))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}
