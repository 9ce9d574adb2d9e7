"""Run parameters shared by the pricing jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

DEFAULT_START = dt.date(2021, 1, 1)
DEFAULT_END = dt.date(2021, 6, 5)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Params:
    """Estimation range (both ends inclusive) and trust thresholds.

    ``company_coverage_ok`` and ``supplier_coverage_ok`` are the minimum
    numbers of distinct reporting companies and carriers a lane-day needs
    before its price is flagged as trusted (``dq_ok``).
    """

    start_date: dt.date = DEFAULT_START
    end_date: dt.date = DEFAULT_END
    company_coverage_ok: int = 5
    supplier_coverage_ok: int = 2

    def __post_init__(self) -> None:
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))

    @classmethod
    def of(cls, **overrides) -> "Params":
        """Build parameters from keyword overrides, rejecting unknown names.

        A misspelt threshold name would otherwise be silently ignored and the
        run would use the default, so unknown keys raise ``ValueError``.
        """
        known = {f.name for f in fields(cls)}
        unknown = sorted(set(overrides) - known)
        if unknown:
            raise ValueError(f"unknown parameter(s): {', '.join(unknown)}; known: {', '.join(sorted(known))}")
        return cls(**overrides)

    def with_range(self, start: dt.date | str, end: dt.date | str) -> "Params":
        return replace(self, start_date=_as_date(start), end_date=_as_date(end))
