"""Contract-days with unusual prices, from arrays of contract-days of which only the outliers become rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from boxrate.operators.day_stats import ContractArrays, dates, from_groups, medians, taken
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE, rates_and_tasks
from boxrate.params import Params


def price_outlier_contracts(contracts: DataFrame, staged: StagedInputs, params: Params, min_values: int = 5,
                            threshold: float = 3.0) -> DataFrame:
    """``analytics.price_outlier_contracts`` of ``contract_periods``."""
    rates, tasks = rates_and_tasks(staged, params)
    keys, kept = [*LANE, "period"], ["datapoint_id", *LANE]
    schema = T.StructType([T.StructField("estimation_date", T.DateType()), *(contracts.schema[c] for c in kept),
                           *(T.StructField(c, T.DoubleType()) for c in ("total_charge_usd", "median_usd", "mad_usd", "score"))])

    def outliers(rows: pa.Table) -> Iterator[list]:
        held = ContractArrays(rows, rates, keys, [])
        for first, last in held.slices():
            contract, day, usd, has_value = held.totals(first, last)
            contract, day, usd = (a[has_value & ~np.isnan(usd)] for a in (contract, day, usd))
            days = last - first + 1
            group, groups = held.group[contract] * days + day - first, len(held.heads) * days
            median, n = medians(group, usd, groups)
            with np.errstate(invalid="ignore", divide="ignore"):
                deviation = np.abs(usd - median[group])
                mad = medians(group, deviation, groups)[0][group]
                # As in Spark, NaN (infinite totals around an infinite median) is larger than any number.
                far = (deviation > threshold * mad) | (np.isnan(deviation) & ~np.isnan(mad))
                found = np.flatnonzero((n[group] >= min_values) & (mad != 0) & far)
                score = deviation[found] / mad[found]
            yield [dates(day[found]), *taken(rows, kept, held.row[contract[found]]),
                   *map(pa.array, (usd[found], median[group[found]], mad[found], score))]

    return from_groups(contracts, tasks, keys, ["datapoint_id"], schema, outliers)
