"""What companies pay beside the market, from arrays of contract-days that Spark neither shuffles nor sorts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxrate.operators.analytics import with_price_ratio
from boxrate.operators.day_stats import ContractArrays, count_distinct, from_groups, medians, taken
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE, rates_and_tasks
from boxrate.params import Params


def company_market_benchmark(contracts: DataFrame, staged: StagedInputs, params: Params) -> DataFrame:
    """``analytics.company_market_benchmark`` of ``contract_periods``.

    A task compares the contract-days of whole lanes with their market and returns one row per company,
    lane and container type for some days; these rows are added up.
    """
    rates, tasks = rates_and_tasks(staged, params)
    keys, payer = [*LANE, "period"], ["company_id", *LANE]
    least = {"company_id": params.company_coverage_ok, "supplier_id": params.supplier_coverage_ok}
    schema = T.StructType([*(contracts.schema[c] for c in payer), T.StructField("n", T.LongType()),
                           T.StructField("paid", T.DoubleType()), T.StructField("market", T.DoubleType())])

    def compared(rows: pa.Table) -> Iterator[list]:
        held = ContractArrays(rows, rates, keys, list(least))
        company, companies = held.codes["company_id"]
        for first, last in held.slices():
            contract, day, usd, has_value = held.totals(first, last)
            days = last - first + 1
            group, groups = held.group[contract] * days + day - first, len(held.heads) * days
            trusted = np.ones(groups, bool)
            for column, enough in least.items():
                codes, n_codes = held.codes[column]
                trusted &= count_distinct(group, codes[contract], n_codes, groups) >= enough
            market = medians(group[has_value], usd[has_value], groups)[0][group]
            taken_in = has_value & trusted[group] & ~np.isnan(usd) & ~np.isnan(market)
            contract, usd, market = contract[taken_in], usd[taken_in], market[taken_in]
            # Code -1 stands for no company.
            pair = held.group[contract] * (companies + 1) + company[contract] + 1
            _, one, at = np.unique(pair, return_index=True, return_inverse=True)
            sums = [np.bincount(at, of, len(one)) for of in (usd, market)]
            yield [*taken(rows, payer, held.row[contract[one]]), pa.array(np.bincount(at, minlength=len(one))), *map(pa.array, sums)]

    sums = from_groups(contracts, tasks, keys, list(least), schema, compared)
    n = F.sum("n")
    return with_price_ratio(sums.groupBy(*payer).agg(n.alias("contract_days"), (F.sum("paid") / n).alias("company_mean_usd"),
                                                     (F.sum("market") / n).alias("market_mean_usd")), staged.ports)
