"""Reports over the event table: usage, tokens, latency, tools, productivity, tasks.

Every report takes the event DataFrame as stored (no validation) and returns a
small DataFrame.  Periods go through `filter_period`, so the time bound
reaches the Parquet scan.  Aggregations are partial-then-final, and top-k
reports use `orderBy(...).limit(k)`, which Spark runs as a per-partition top-k.
NULL is its own group everywhere and ties break on the group key ascending,
NULLs first.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from usagelens.functions.meta import meta_fields, whole_number
from usagelens.functions.rounding import ratio, round_half_up_double, round_mean_half_up
from usagelens.functions.time import day_bucket
from usagelens.operators.filters import filter_period
from usagelens.operators.percentiles import rank_percentiles
from usagelens.schema import COUNTERS
from usagelens.session import stage

USAGE_GROUPS = ("day", "user", "project", "task_id", "tool", "source", "event")
TOKEN_GROUPS = ("day", "model", "source", "user", "project", "task_id")
TOKEN_SOURCES = ("claude-code", "cursor")
LATENCY_GROUPS = ("day", "model")
PRODUCTIVITY_GROUPS = ("day", "user")

# Productivity sums: output column and the `meta` key it adds up.
PRODUCTIVITY_SUMS = (
    ("lines_added", "linesAdded"),
    ("lines_accepted", "acceptedLinesAdded"),
    ("tabs_shown", "tabsShown"),
    ("tabs_accepted", "tabsAccepted"),
    ("accepts", "accepts"),
    ("rejects", "rejects"),
)

COST_OUT = T.DecimalType(28, 4)
TASK_TOP_TOOLS = 8


def _check(name: str, value, allowed) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {list(allowed)}, got {value!r}")


def _check_limit(limit: int, high: int) -> None:
    if not isinstance(limit, int) or not 1 <= limit <= high:
        raise ValueError(f"limit must be an integer from 1 to {high}, got {limit!r}")


def total_tokens() -> Column:
    """Sum of the four counters, cache tokens included."""
    return F.col("tokens_in") + F.col("tokens_out") + F.col("cache_read") + F.col("cache_write")


def _bucket(group_by: str) -> Column:
    return (day_bucket("ts") if group_by == "day" else F.col(group_by)).alias("bucket")


def _period(ev: DataFrame, period: str, as_of) -> DataFrame:
    return filter_period(ev, period, as_of)


def latency_ms() -> Column:
    """A message's turn latency from its `meta`; NULL without a number there."""
    return whole_number(meta_fields("meta", {"latency_ms": T.DoubleType()})["latency_ms"])


def query_usage(ev: DataFrame, group_by: str = "day", user: str | None = None,
                period: str = "7d", as_of: dt.datetime | str | None = None) -> DataFrame:
    """Events of every kind per bucket: `bucket, count`, ordered by bucket."""
    _check("group_by", group_by, USAGE_GROUPS)
    ev = _period(ev, period, as_of)
    if user:
        ev = ev.where(F.col("user") == F.lit(user))
    return ev.groupBy(_bucket(group_by)).agg(F.count(F.lit(1)).alias("count")).orderBy("bucket")


def _tool_counts(ev: DataFrame, name: str, limit: int) -> DataFrame:
    return (
        ev.where((F.col("event") == "tool_use") & F.col("tool").isNotNull())
        .groupBy("tool").agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc("tool"))
        .limit(limit)
    )


def top_tools(ev: DataFrame, limit: int = 10, period: str = "7d", as_of=None) -> DataFrame:
    """The `limit` most used tools by tool_use count: `tool, count`."""
    _check_limit(limit, 50)
    return _tool_counts(_period(ev, period, as_of), "count", limit)


def sessions_summary(ev: DataFrame, limit: int = 50, period: str = "7d", as_of=None) -> DataFrame:
    """The `limit` most recently started sessions with counts, span and duration.

    `user` and `project` come from the session's earliest row (ties by user,
    then project, NULLs first); the duration is whole milliseconds div 1000.
    """
    _check_limit(limit, 200)
    ev = _period(ev, period, as_of)
    first = F.min(F.struct("ts", "user", "project"))
    agg = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        first.alias("_first"),
    )
    return agg.orderBy(F.desc("started"), F.asc("session_id")).limit(limit).select(
        "session_id",
        F.col("_first.user").alias("user"),
        F.col("_first.project").alias("project"),
        "events", "tool_uses", "started", "ended",
        ((F.unix_millis("ended") - F.unix_millis("started")) / 1000).cast("long").alias("duration_s"),
    )


def token_sums(messages: Column | None = None) -> list[Column]:
    """Sums of the counters and the cost; `messages` counts them where a row stands for several."""
    return [
        F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"),
        F.sum("cache_read").alias("cache_read"),
        F.sum("cache_write").alias("cache_write"),
        F.sum(total_tokens()).alias("total"),
        F.round(F.sum(F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))), 4)
        .cast(COST_OUT).alias("cost_usd"),
        (F.count(F.lit(1)) if messages is None else messages).alias("messages"),
    ]


def token_usage(ev: DataFrame, group_by: str = "day", source: str | None = None,
                period: str = "7d", as_of=None) -> DataFrame:
    """Token and cost totals of message events per bucket, ordered by bucket.

    Cost treats NULL as 0 and is rounded half up to 4 places.
    """
    _check("group_by", group_by, TOKEN_GROUPS)
    if source is not None:
        _check("source", source, TOKEN_SOURCES)
    ev = _period(ev, period, as_of).where(F.col("event") == "message")
    if source is not None:
        ev = ev.where(F.col("source") == F.lit(source))
    return ev.groupBy(_bucket(group_by)).agg(*token_sums()).orderBy("bucket")


def latency_stats(ev: DataFrame, group_by: str = "day", period: str = "7d", as_of=None) -> DataFrame:
    """Turn latency of messages per bucket: turns, rounded mean, p50, p95 and max."""
    _check("group_by", group_by, LATENCY_GROUPS)
    samples = _period(ev, period, as_of).where(F.col("event") == "message").select(
        _bucket(group_by), latency_ms().alias("latency_ms")
    )
    return latency_measures(samples, ["bucket"]).orderBy("bucket")


def latency_measures(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Turns, rounded mean, p50, p95 and max of `latency_ms` per `keys`; groups without a latency have no row."""
    stats = rank_percentiles(samples, keys, "latency_ms", (50, 95), fractional=True)
    return stats.select(
        *keys,
        F.col("n").alias("turns"),
        round_mean_half_up(F.col("total"), F.col("n")).alias("avg_ms"),
        F.col("p50").alias("p50_ms"),
        F.col("p95").alias("p95_ms"),
        F.col("max").alias("max_ms"),
    )


def tool_stats_top(ev: DataFrame, limit: int = 15, period: str = "7d", as_of=None) -> DataFrame:
    """The list half of the tool statistics: `tool, uses`."""
    _check_limit(limit, 50)
    return _tool_counts(_period(ev, period, as_of), "uses", limit)


def _web(key: str) -> Column:
    value = whole_number(meta_fields("meta", {key: T.DoubleType()})[key])
    return F.coalesce(F.sum(F.when(F.col("event") == "message", value)), F.lit(0)).alias(key)


def tool_stats_summary(ev: DataFrame, period: str = "7d", as_of=None) -> DataFrame:
    """One row: tool uses (NULL tools included), errors, web searches and fetches, error rate.

    The error rate is errors / uses rounded to 4 places from the double
    quotient, 0 without uses and not capped at 1.
    """
    agg = _period(ev, period, as_of).agg(
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.count_if(F.col("event") == "error").alias("errors"),
        _web("web_search"),
        _web("web_fetch"),
    )
    rate = F.when(
        F.col("tool_uses") > 0, round_half_up_double(ratio(F.col("errors"), F.col("tool_uses")), 4)
    ).otherwise(F.lit(0.0))
    return agg.select("tool_uses", "errors", "web_search", "web_fetch", rate.alias("error_rate"))


def tool_stats(ev: DataFrame, limit: int = 15, period: str = "7d", as_of=None) -> DataFrame:
    """The tool statistics reply as one row: the summary plus the top tools list.

    The two halves are unioned and folded by a global aggregate, so no join is
    needed to put them side by side.
    """
    summary = tool_stats_summary(ev, period, as_of)
    top = tool_stats_top(ev, limit, period, as_of)
    entry = F.struct(F.col("tool").alias("tool"), F.col("uses").alias("uses"))
    listed = top.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("uses")).alias("k"), F.col("tool").alias("t"), entry.alias("e")))
        ).alias("_sorted")
    ).select(F.transform("_sorted", lambda x: x["e"]).alias("top_tools"))
    both = summary.unionByName(listed, allowMissingColumns=True)
    return both.agg(
        F.max("tool_uses").alias("tool_uses"),
        F.max("errors").alias("errors"),
        F.max("web_search").alias("web_search"),
        F.max("web_fetch").alias("web_fetch"),
        F.max("error_rate").alias("error_rate"),
        F.coalesce(
            F.first("top_tools", ignorenulls=True),
            F.array().cast("array<struct<tool:string,uses:bigint>>"),
        ).alias("top_tools"),
    )


def stop_reasons(ev: DataFrame, period: str = "7d", as_of=None) -> DataFrame:
    """Messages per `meta.stop_reason`, most frequent first; billing rows land in NULL."""
    reason = meta_fields("meta", {"stop_reason": T.StringType()})["stop_reason"]
    return (
        _period(ev, period, as_of).where(F.col("event") == "message")
        .groupBy(reason.alias("stop_reason")).agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("stop_reason"))
    )


def productivity(ev: DataFrame, group_by: str = "day", period: str = "7d", as_of=None) -> DataFrame:
    """Productivity sums per `meta.day` or `meta.email`, with the two accept rates.

    A sum of only NULLs is NULL.  Rates are ratios of sums rounded to 3 places
    from the double quotient; NULL on a zero or NULL denominator.
    """
    _check("group_by", group_by, PRODUCTIVITY_GROUPS)
    rows = productivity_rows(_period(ev, period, as_of))
    rows = rows.withColumnRenamed("day" if group_by == "day" else "email", "bucket")
    return productivity_measures(rows, ["bucket"]).orderBy("bucket")


def productivity_rows(ev: DataFrame, *extra: Column) -> DataFrame:
    """The `day`, `email` and counters of productivity events, and `extra` columns of the events."""
    keys = {"day": T.StringType(), "email": T.StringType()}
    keys.update({key: T.DoubleType() for _, key in PRODUCTIVITY_SUMS})
    m = meta_fields("meta", keys)
    return ev.where(F.col("event") == "productivity").select(
        *extra, m["day"].alias("day"), m["email"].alias("email"),
        *[whole_number(m[key]).alias(name) for name, key in PRODUCTIVITY_SUMS],
    )


def productivity_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and accept rates of `productivity_rows` per `keys`."""
    sums = rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name, _ in PRODUCTIVITY_SUMS])
    return sums.select(
        *keys, *[name for name, _ in PRODUCTIVITY_SUMS],
        round_half_up_double(ratio(F.col("lines_accepted"), F.col("lines_added")), 3).alias("line_accept_rate"),
        round_half_up_double(ratio(F.col("tabs_accepted"), F.col("tabs_shown")), 3).alias("tab_accept_rate"),
    )


def _task_effort_aggs() -> list[Column]:
    return [
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("event") == "message").alias("messages"),
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.count_if(F.col("event") == "error").alias("errors"),
        F.sum(total_tokens()).alias("tokens"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    ]


def by_task(ev: DataFrame, limit: int = 30, period: str = "7d", as_of=None) -> DataFrame:
    """Effort per task over events of every kind, the `limit` costliest tasks."""
    _check_limit(limit, 100)
    return every_task(_period(ev, period, as_of)).orderBy(F.desc("tokens"), F.asc("task_id")).limit(limit)


def every_task(ev: DataFrame) -> DataFrame:
    """Effort of every task over events of every kind."""
    return ev.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(*_task_effort_aggs())


def task_cost(ev: DataFrame, prices: dict[str, tuple[str, str, str, str]]) -> DataFrame:
    """Cost of the messages of every task, and the usage that no price covers.

    A billed message costs what was billed.  One from an assistant transcript costs its
    tokens at the price of its model: `prices` maps a model to dollars per million
    `tokens_in`, `tokens_out`, `cache_read` and `cache_write`, as decimal text.  Sums are
    exact and rounded half up to 4 places at the end.  Messages without a task are a
    group of their own.
    """
    per_token = T.DecimalType(16, 12)
    listed = F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(per_token)))
    if prices:
        listed = F.create_map(*[
            part for model, dollars in prices.items()
            for part in (F.lit(model), F.array(*[F.lit(Decimal(d) / 1_000_000).cast(per_token) for d in dollars]))
        ])
    rates = F.when(F.col("source") == "claude-code", F.try_element_at(listed, F.col("model")))
    parts = [(F.col(c).cast("decimal(20,0)") * F.get(rates, i)).cast("decimal(32,12)") for i, c in enumerate(COUNTERS)]
    rows = ev.where(F.col("event") == "message").select(
        "task_id", total_tokens().alias("tokens"), F.coalesce(F.col("cost_usd"), reduce(add, parts)).alias("cost")
    )
    unpriced = F.col("cost").isNull()
    return rows.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("tokens").alias("tokens"),
        F.coalesce(F.round(F.sum("cost"), 4).cast(COST_OUT), F.lit(0).cast(COST_OUT)).alias("cost_usd"),
        F.count_if(unpriced).alias("unpriced_messages"),
        F.coalesce(F.sum(F.when(unpriced, F.col("tokens"))), F.lit(0)).alias("unpriced_tokens"),
    )


def team_usage(ev: DataFrame) -> DataFrame:
    """Sessions, tasks, events, tokens, cost and accepted lines per user, over both assistants."""
    accepted = whole_number(meta_fields("meta", {"acceptedLinesAdded": T.DoubleType()})["acceptedLinesAdded"])
    cost = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))
    return ev.groupBy("user").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("task_id").alias("tasks"),
        F.count_if(F.col("event") == "message").alias("messages"),
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.count_if(F.col("event") == "error").alias("errors"),
        F.sum(total_tokens()).alias("tokens"),
        F.round(F.sum(cost), 4).cast(COST_OUT).alias("cost_usd"),
        F.coalesce(F.sum(F.when(F.col("event") == "productivity", accepted)), F.lit(0)).alias("lines_accepted"),
    )


def untracked_usage(ev: DataFrame, period: str = "7d", as_of=None) -> DataFrame:
    """One row: distinct sessions and tokens of messages without a task; (0, NULL) when none."""
    return (
        _period(ev, period, as_of)
        .where((F.col("event") == "message") & F.col("task_id").isNull())
        .agg(F.count_distinct("session_id").alias("sessions"), F.sum(total_tokens()).alias("tokens"))
    )


def task_effort(ev: DataFrame, limit: int = 30, period: str = "7d", as_of=None) -> DataFrame:
    """The effort reply: tracked task rows plus one untracked row."""
    tracked = by_task(ev, limit, period, as_of).select(F.lit(True).alias("tracked"), "*")
    untracked = untracked_usage(ev, period, as_of).select(
        F.lit(False).alias("tracked"), F.lit(None).cast("string").alias("task_id"), "sessions", "tokens"
    )
    return tracked.unionByName(untracked, allowMissingColumns=True).select(
        "tracked", "task_id", "sessions", "messages", "tool_uses", "errors", "tokens", "first_seen", "last_seen"
    )


def tokens_reconciliation(ev: DataFrame, period: str = "7d", as_of=None) -> DataFrame:
    """One row: tracked + untracked tokens against message tokens, and the gap."""
    total = total_tokens()
    message = F.col("event") == "message"
    tracked = F.col("task_id").isNotNull()
    agg = _period(ev, period, as_of).agg(
        F.coalesce(F.sum(F.when(tracked, total)), F.lit(0)).alias("tracked_tokens"),
        F.coalesce(F.sum(F.when(message & ~tracked, total)), F.lit(0)).alias("untracked_tokens"),
        F.coalesce(F.sum(F.when(message, total)), F.lit(0)).alias("message_tokens"),
    )
    return agg.withColumn(
        "gap", F.col("tracked_tokens") + F.col("untracked_tokens") - F.col("message_tokens")
    )


def rank_percentiles_report(ev: DataFrame, keys: list[str], value: str,
                            ps: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Exact lower-rank percentiles of `value` per `keys` over message events."""
    stats = rank_percentiles(ev.where(F.col("event") == "message"), keys, value, ps)
    return stats.select(
        *keys, "n", (F.col("total") / F.col("n")).alias("mean"), "max", *[f"p{p}" for p in ps]
    )


# Per-task drill-down -------------------------------------------------------


def _task_rows(ev: DataFrame, tasks: DataFrame | None) -> DataFrame:
    ev = ev.where(F.col("task_id").isNotNull())
    if tasks is not None:
        ev = ev.join(tasks.select("task_id").distinct(), "task_id", "left_semi")
    return ev


def task_summary(ev: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """All-time totals per task; `days_active` counts distinct UTC days.

    With `tasks` (a `task_id` column) only those tasks are reported, and a task
    without rows still gets a row: 0 sessions and days, NULL measures.
    """
    agg = _task_rows(ev, tasks).groupBy("task_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("event") == "message").alias("messages"),
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.count_if(F.col("event") == "error").alias("errors"),
        F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"),
        F.sum("cache_read").alias("cache_read"),
        F.sum("cache_write").alias("cache_write"),
        F.sum(total_tokens()).alias("tokens_total"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct(day_bucket("ts")).alias("days_active"),
    )
    if tasks is None:
        return agg
    return tasks.select("task_id").distinct().join(agg, "task_id", "left").select(
        "task_id",
        F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"),
        "messages", "tool_uses", "errors", "tokens_in", "tokens_out", "cache_read", "cache_write",
        "tokens_total", "first_seen", "last_seen",
        F.coalesce("days_active", F.lit(0).cast("long")).alias("days_active"),
    )


def task_by_model(ev: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """Each task's messages and tokens per model, costliest model first."""
    return (
        _task_rows(ev, tasks).where(F.col("event") == "message")
        .groupBy("task_id", "model")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(total_tokens()).alias("tokens"))
        .orderBy(F.asc("task_id"), F.desc("tokens"), F.asc_nulls_first("model"))
    )


def task_top_tools(ev: DataFrame, tasks: DataFrame | None = None, limit: int = TASK_TOP_TOOLS) -> DataFrame:
    """Each task's `limit` most used tools, with their rank (ties by tool name)."""
    counts = (
        _task_rows(ev, tasks)
        .where((F.col("event") == "tool_use") & F.col("tool").isNotNull())
        .groupBy("task_id", "tool").agg(F.count(F.lit(1)).alias("uses"))
    )
    rank = F.row_number().over(Window.partitionBy("task_id").orderBy(F.desc("uses"), F.asc("tool")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= limit)


def task_latency(ev: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """Each task's message latency: p50, p95 and rounded mean; NULL without samples."""
    rows = _task_rows(ev, tasks)
    samples = rows.where(F.col("event") == "message").select("task_id", latency_ms().alias("latency_ms"))
    stats = rank_percentiles(samples, ["task_id"], "latency_ms", (50, 95), fractional=True)
    known = tasks.select("task_id") if tasks is not None else rows.select("task_id")
    return known.distinct().join(stats, "task_id", "left").select(
        "task_id",
        F.col("p50").alias("p50_ms"),
        F.col("p95").alias("p95_ms"),
        round_mean_half_up(F.col("total"), F.col("n")).alias("avg_ms"),
    )


#: What the drill-down counts events by, next to their task.
_TASK_SETS = {
    "kind": ("event", "model"),
    "tool": ("event", "tool"),
    "session": ("session_id",),
    "day": ("day",),
    "latency": ("event", "latency_ms"),
}


def task_counts(ev: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """Events per task and, each on its own, kind and model, tool, session, day and latency, from one pass.

    `counted` names the key of `_TASK_SETS` that a row belongs to.  The rows hold the
    number of events, the token counters and the first and last time.
    """
    rows = _task_rows(ev, tasks).select(
        "task_id", "event", "model", "tool", "session_id", day_bucket("ts").alias("day"), latency_ms().alias("latency_ms"),
        "ts", "tokens_in", "tokens_out", "cache_read", "cache_write",
    )
    columns = ["task_id", "event", "model", "tool", "session_id", "day", "latency_ms"]
    sets = [["task_id", *own] for own in _TASK_SETS.values()]
    absent = lambda own: sum(1 << (len(columns) - 1 - k) for k, c in enumerate(columns) if c not in ("task_id", *own))
    counted = F.lit(None).cast("string")
    for name, own in _TASK_SETS.items():
        counted = F.when(F.col("_set") == absent(own), name).otherwise(counted)
    return (
        rows.groupingSets([[F.col(c) for c in own] for own in sets], *columns)
        .agg(
            F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(c) for c in ("tokens_in", "tokens_out", "cache_read", "cache_write")],
            F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        )
        .withColumn("counted", counted)
        .drop("_set")
    )


def _summary_of(counts: DataFrame) -> DataFrame:
    """`task_summary` of the tasks in `task_counts`."""
    of = lambda name, value: F.when(F.col("counted") == name, value)
    events = lambda kind: F.coalesce(F.sum(of("kind", F.when(F.col("event") == kind, F.col("n")))), F.lit(0))
    return counts.groupBy("task_id").agg(
        F.count(of("session", F.col("session_id"))).alias("sessions"),
        events("message").alias("messages"), events("tool_use").alias("tool_uses"), events("error").alias("errors"),
        *[F.sum(of("kind", F.col(c))).alias(c) for c in ("tokens_in", "tokens_out", "cache_read", "cache_write")],
        F.sum(of("kind", total_tokens())).alias("tokens_total"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(of("day", F.col("day"))).alias("days_active"),
    )


def task_stats(ev: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """The whole drill-down, one nested row per task.

    Totals and latency as in `task_summary` and `task_latency`; `models` and
    `top_tools` as ordered lists; `error_pct` = errors * 100 / tool_uses to one
    place (0 without uses); `has_data` when the task has a message.  The events are
    read once, for `task_counts`, which are staged as all parts come from them.
    """
    counts = stage(ev.sparkSession, task_counts(ev, tasks), "task_counts")
    of = lambda name: counts.where(F.col("counted") == name)
    summary = _summary_of(counts)
    if tasks is not None:
        summary = tasks.select("task_id").distinct().join(summary, "task_id", "left").fillna(0, ["sessions", "days_active"])
    stats = rank_percentiles(of("latency").where("event = 'message'"), ["task_id"], "latency_ms", (50, 95), True, times="n")
    latency = stats.select(
        "task_id", F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"),
        round_mean_half_up(F.col("total"), F.col("n")).alias("avg_ms"),
    )
    model_entry = F.struct("model", F.col("n").alias("messages"), total_tokens().alias("tokens"))
    models = of("kind").where("event = 'message'").groupBy("task_id").agg(
        F.array_sort(F.collect_list(F.struct((-total_tokens()).alias("k"), F.col("model").alias("m"), model_entry.alias("e"))))
        .alias("_models")
    ).select("task_id", F.transform("_models", lambda x: x["e"]).alias("models"))
    rank = F.row_number().over(Window.partitionBy("task_id").orderBy(F.desc("n"), F.asc("tool")))
    tool_entry = F.struct("tool", F.col("n").alias("uses"))
    tools = (
        of("tool").where("event = 'tool_use' AND tool IS NOT NULL").withColumn("rank", rank)
        .where(F.col("rank") <= TASK_TOP_TOOLS).groupBy("task_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), tool_entry.alias("e")))).alias("_tools"))
        .select("task_id", F.transform("_tools", lambda x: x["e"]).alias("top_tools"))
    )

    error_pct = F.when(
        F.col("tool_uses") > 0, round_half_up_double(ratio(F.col("errors") * 100, F.col("tool_uses")), 1)
    ).otherwise(F.lit(0.0))
    joined = summary.join(latency, "task_id", "left").join(models, "task_id", "left").join(tools, "task_id", "left")
    return joined.select(
        "task_id", "sessions", "messages", "tool_uses", "errors", "tokens_in", "tokens_out",
        "cache_read", "cache_write", "tokens_total", "first_seen", "last_seen", "days_active",
        "p50_ms", "p95_ms", "avg_ms",
        F.coalesce("models", F.array().cast("array<struct<model:string,messages:bigint,tokens:bigint>>")).alias("models"),
        F.coalesce("top_tools", F.array().cast("array<struct<tool:string,uses:bigint>>")).alias("top_tools"),
        error_pct.alias("error_pct"),
        F.coalesce(F.col("messages") > 0, F.lit(False)).alias("has_data"),
    )


def cost_by_model_day(ev: DataFrame, period: str = "all", as_of=None) -> DataFrame:
    """Token and cost totals of message events per (UTC day, model), ordered by day then model."""
    ev = _period(ev, period, as_of).where(F.col("event") == "message")
    return (
        ev.groupBy(day_bucket("ts").alias("day"), F.col("model"))
        .agg(*token_sums())
        .orderBy(F.asc("day"), F.asc_nulls_first("model"))
    )


def tool_errors_by_day(ev: DataFrame, period: str = "all", as_of=None) -> DataFrame:
    """Per UTC day with tool uses or errors: uses (NULL tools included), errors and the error rate.

    The rate is rounded as in `tool_stats_summary`, 0 on a day without uses.
    """
    rows = _period(ev, period, as_of).where(F.col("event").isin("tool_use", "error"))
    agg = rows.groupBy(day_bucket("ts").alias("day")).agg(
        F.count_if(F.col("event") == "tool_use").alias("tool_uses"),
        F.count_if(F.col("event") == "error").alias("errors"),
    )
    rate = F.when(
        F.col("tool_uses") > 0, round_half_up_double(ratio(F.col("errors"), F.col("tool_uses")), 4)
    ).otherwise(F.lit(0.0))
    return agg.select("day", "tool_uses", "errors", rate.alias("error_rate")).orderBy("day")


def sessions_by_day(ev: DataFrame, period: str = "all", as_of=None) -> DataFrame:
    """Per UTC day: distinct sessions with any event, distinct sessions with a message, and messages."""
    rows = _period(ev, period, as_of)
    is_message = F.col("event") == "message"
    return (
        rows.groupBy(day_bucket("ts").alias("day"))
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct(F.when(is_message, F.col("session_id"))).alias("message_sessions"),
            F.count_if(is_message).alias("messages"),
        )
        .orderBy("day")
    )
