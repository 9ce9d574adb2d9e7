"""Date-range helpers: the estimation-day spine and validity clipping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "estimation_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; none if start > end."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def clip_to_range(df: DataFrame, start: dt.date, end: dt.date, lo: str, hi: str,
                  lo_out: str = "day_lo", hi_out: str = "day_hi") -> DataFrame:
    """Intersect each row's inclusive [lo, hi] interval with [start, end].

    Rows whose interval misses the range, is inverted or has a null bound are
    dropped. ``sequence`` would count down on reversed bounds, so the explicit
    ``day_lo <= day_hi`` guard is what makes an inverted interval price nothing.
    """
    clipped = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).withColumns({
        lo_out: F.greatest(F.col(lo), F.lit(start)),
        hi_out: F.least(F.col(hi), F.lit(end)),
    })
    return clipped.where(F.col(lo_out) <= F.col(hi_out))


def days_between(lo: Column | str, hi: Column | str) -> Column:
    """Array of every day from ``lo`` to ``hi`` inclusive (callers ensure lo <= hi)."""
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    return F.sequence(lo_c, hi_c)


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", F.col(day) if isinstance(day, str) else day).cast("date")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month holding ``day``."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")
