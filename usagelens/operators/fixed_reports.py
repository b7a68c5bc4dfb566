"""All grouped usage reports for all periods at once, as one long table for fixed charts.

Events are first summed per day and combination of group columns.  Periods start at
midnight UTC, so these daily totals answer every count and token report, and the event
table is not read again for each of them.  Latencies and productivity, which such
totals cannot answer, take one more pass each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.time import day_bucket
from usagelens.operators import reports as R
from usagelens.operators.filters import PERIOD_DAYS, period_cutoff

VALUE_TYPE = "decimal(38,4)"
_GROUP = ["period", "grouping", "source_filter", "bucket"]


def _periods(as_of: dt.datetime | str) -> Column:
    """The report periods that an event's `ts` lies in."""
    held = []
    for period in PERIOD_DAYS:
        start = period_cutoff(period, as_of)
        held.append(F.lit(period) if start is None else F.when(F.col("ts") >= F.lit(start), F.lit(period)))
    return F.array_compact(F.array(*held)).alias("periods")


def daily_totals(ev: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Event counts, tokens and cost per day and combination of all group columns."""
    columns = dict.fromkeys(g for g in R.USAGE_GROUPS + R.TOKEN_GROUPS if g != "day")
    return ev.groupBy(_periods(as_of), day_bucket("ts").alias("day"), *columns).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(name).alias(name) for name in ("tokens_in", "tokens_out", "cache_read", "cache_write", "cost_usd")],
    )


def _per_group(rows: DataFrame, buckets: dict[str, str]) -> DataFrame:
    """Each row once per period and grouping it counts in; `buckets` maps groupings to columns."""
    if "source_filter" not in rows.columns:
        rows = rows.withColumn("source_filter", F.lit(None).cast("string"))
    groups = [F.struct(F.lit(g).alias("grouping"), F.col(c).alias("bucket")) for g, c in buckets.items()]
    return rows.withColumn("period", F.explode("periods")).select("*", F.inline(F.array(*groups)))


def _long(report: str, rows: DataFrame) -> DataFrame:
    """One row per measure: every column but the group's."""
    measures = [c for c in rows.columns if c not in _GROUP]
    values = [F.col(m).cast(VALUE_TYPE).alias(m) for m in measures]
    return rows.select(F.lit(report).alias("report"), *_GROUP, *values).unpivot(
        ["report", *_GROUP], measures, "measure", "value"
    )


def report_table(ev: DataFrame, daily: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """`report, period, grouping, source_filter, bucket, measure, value` of every grouped report.

    `daily` are the `daily_totals` of `ev`.  Token reports come for all sources (a null
    `source_filter`) and for each source by itself.  Groups without events have no row.
    """
    usage = _per_group(daily, {g: g for g in R.USAGE_GROUPS})
    usage = usage.groupBy(*_GROUP).agg(F.sum("events").alias("count"))

    any_source = F.lit(None).cast("string")
    filters = F.when(F.col("source").isin(*R.TOKEN_SOURCES), F.array(any_source, F.col("source")))
    messages = daily.where(F.col("event") == "message").withColumn(
        "source_filter", F.explode(F.coalesce(filters, F.array(any_source)))
    )
    tokens = _per_group(messages, {g: g for g in R.TOKEN_GROUPS})
    tokens = tokens.groupBy(*_GROUP).agg(*R.token_sums(F.sum("events")))

    samples = ev.where(F.col("event") == "message").select(
        _periods(as_of), day_bucket("ts").alias("day"), "model", R.latency_ms().alias("latency_ms")
    )
    latency = R.latency_measures(_per_group(samples, {g: g for g in R.LATENCY_GROUPS}), _GROUP)

    work = R.productivity_rows(ev, _periods(as_of))
    work = R.productivity_measures(_per_group(work, {"day": "day", "user": "email"}), _GROUP)

    return (
        _long("query_usage", usage)
        .unionByName(_long("token_usage", tokens))
        .unionByName(_long("latency_stats", latency))
        .unionByName(_long("productivity", work))
    )
