"""Weekly and monthly lane prices from arrays of contract-days, which Spark neither shuffles nor sorts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from boxrate.operators.day_stats import ContractArrays, count_distinct, from_groups, median_of_runs, taken
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE, rates_and_tasks
from boxrate.params import Params

# Values of one lane and period that a task holds, at 8 bytes each.
VALUES_AT_ONCE = 50_000_000


def period_prices(contracts: DataFrame, staged: StagedInputs, params: Params, distinct: dict[str, str]) -> DataFrame:
    """Per ``period`` of ``contract_periods``, lane and container type: mean, exact median and number of the contract-days with a value.

    ``distinct`` names the count of different values of a column among these contract-days.
    """
    rates, tasks = rates_and_tasks(staged, params)
    keys = ["period", *LANE]
    schema = T.StructType([*(contracts.schema[c] for c in keys), T.StructField("mean_usd", T.DoubleType()),
                           T.StructField("median_usd", T.DoubleType()), T.StructField("contract_days", T.LongType()),
                           *(T.StructField(name, T.LongType()) for name in distinct.values())])

    def prices(rows: pa.Table) -> Iterator[list]:
        held = ContractArrays(rows, rates, keys, list(distinct))
        groups = len(held.heads)
        room = np.bincount(held.group, held.hi - held.lo + 1, groups).astype(np.int64)
        begin = np.cumsum(room) - room
        values, n, sums = np.empty(room.sum()), np.zeros(groups, np.int64), np.zeros(groups)
        priced = np.zeros(len(held.group), bool)
        for first, last in held.slices():
            contract, _, usd, has_value = held.totals(first, last)
            contract, usd = contract[has_value], usd[has_value]
            # Contracts come in the order of their groups, so the nth value of a group has its place.
            group = held.group[contract]
            new = np.bincount(group, minlength=groups)
            values[(begin + n - np.cumsum(new) + new)[group] + np.arange(len(group))] = usd
            priced[contract] = True
            n, sums = n + new, sums + np.bincount(group, usd, groups)
        found = np.flatnonzero(n)
        for start, size in zip(begin[found], n[found]):
            values[start:start + size].sort()
        median = median_of_runs(values, begin[found], n[found])
        counts = [count_distinct(held.group[priced], codes[priced], n_codes, groups)[found] for codes, n_codes in held.codes.values()]
        yield [*taken(rows, keys, held.heads[found]), *map(pa.array, (sums[found] / n[found], median, n[found], *counts))]

    return from_groups(contracts, tasks, keys, list(distinct), schema, prices)
