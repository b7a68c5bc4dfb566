"""Row filters of the reports: report periods and equality filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report periods and their length in days; "all" has no lower bound.
PERIOD_DAYS = {"24h": 1, "7d": 7, "30d": 30, "all": None}


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO 8601 text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def period_cutoff(period: str, as_of: dt.datetime | str, exact: bool = False) -> dt.datetime | None:
    """Lower bound of a report period.

    A period covers whole UTC days: '7d' as of 2026-11-02 12:00 starts at
    2026-10-26 00:00.  With `exact` the bound is `as_of` minus the period.
    """
    if period not in PERIOD_DAYS:
        raise ValueError(f"period must be one of {sorted(PERIOD_DAYS)}, got {period!r}")
    days = PERIOD_DAYS[period]
    if days is None:
        return None
    start = as_instant(as_of) - dt.timedelta(days=days)
    if not exact:
        start = start.replace(hour=0, minute=0, second=0, microsecond=0)
    return start


def filter_period(ev: DataFrame, period: str = "7d", as_of: dt.datetime | str | None = None,
                  exact: bool = False) -> DataFrame:
    """Events with `ts` at or after the period's cutoff; there is no upper bound.

    The bound is a literal on the bare `ts` column, so Parquet pushes it down.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    cutoff = period_cutoff(period, as_of, exact)
    if cutoff is None:
        return ev
    return ev.where(F.col("ts") >= F.lit(cutoff))


def filter_events(ev: DataFrame, user: str | None = None, source: str | None = None,
                  task_id: str | None = None, event: str | None = None) -> DataFrame:
    """Conjunction of exact, case-sensitive equalities; an empty user means no user filter."""
    for name, value in (("user", user or None), ("source", source), ("task_id", task_id), ("event", event)):
        if value is not None:
            ev = ev.where(F.col(name) == F.lit(value))
    return ev
