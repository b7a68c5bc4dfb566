"""Scheduled report jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding `usage_events.parquet`
and returns the report as a lazy DataFrame.  Jobs pin the reporting clock to
`REPORT_AS_OF` unless given another one, so a rerun gives the same answer.

Next to each job is SQL that states the same report for DuckDB over the
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

import inspect
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import reports as R
from usagelens.operators.filters import filter_events, filter_period
from usagelens.operators.fixed_reports import daily_totals, report_table
from usagelens.session import configure, run_dir, stage
from usagelens.sources.tables import read_events, table_path

# The reporting clock of the scheduled jobs.
REPORT_AS_OF = "2026-11-02T12:00:00Z"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table of a landing folder, read with its fixed schema."""
    configure(spark)
    return read_events(spark, table_path(tables_dir, "usage_events"))


#: Reports whose period, grouping and other choices a caller may set.
CHOOSABLE = {
    report.__name__: report
    for report in (R.query_usage, R.top_tools, R.sessions_summary, R.token_usage, R.latency_stats, R.tool_stats,
                   R.stop_reasons, R.productivity, R.by_task, R.untracked_usage)
}


def chosen_report(spark: SparkSession, tables_dir: str, report: str, choices: dict[str, str]) -> DataFrame:
    """A report with choices given as text, such as `period`, `group_by`, `source`, `user`, `limit` or `as_of`.

    What is not chosen keeps the report's own default; the clock is then the present time.
    """
    if report not in CHOOSABLE:
        raise ValueError(f"report must be one of {sorted(CHOOSABLE)}, got {report!r}")
    known = list(inspect.signature(CHOOSABLE[report]).parameters)[1:]
    if unknown := set(choices) - set(known):
        raise ValueError(f"{report} takes {known}, not {sorted(unknown)}")
    typed = {name: int(value) if name == "limit" else value for name, value in choices.items()}
    return CHOOSABLE[report](events(spark, tables_dir), **typed)


# DuckDB helpers shared by the SQL below.  `meta_long(k)` is a top-level
# numeric meta key, NULL unless meta is an object holding an integer there.
_DAY = "strftime(timezone('UTC', ts), '%Y-%m-%d')"
_TOTAL = "(tokens_in + tokens_out + cache_read + cache_write)"


def _meta_long(key: str) -> str:
    return (f"(CASE WHEN json_type(meta, '$.{key}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(meta, '$.{key}') AS BIGINT) END)")


def _meta_text(key: str) -> str:
    return f"(CASE WHEN json_type(meta, '$.{key}') = 'VARCHAR' THEN json_extract_string(meta, '$.{key}') END)"


def _round_double(expr: str, places: int) -> str:
    """DuckDB twin of `round_half_up_double`: exact rounding of a double, halves away from zero."""
    scale = f"{10 ** places}.0"
    a = f"abs({expr})"
    p = f"({a} * {scale})"
    c = f"({a} * 134217729.0)"
    hi = f"({c} - ({c} - {a}))"
    lo = f"({a} - {hi})"
    err = f"(({hi} * {scale} - {p}) + {lo} * {scale})"
    frac = f"({p} - floor({p}))"
    up = f"(CASE WHEN {frac} > 0.5 THEN 1 WHEN {frac} = 0.5 AND {err} >= 0 THEN 1 ELSE 0 END)"
    mag = f"((floor({p}) + {up}) / {scale})"
    return f"(CASE WHEN ({expr}) < 0 THEN -{mag} ELSE {mag} END)"


def _pct_sql(value: str, key: str, frac: float) -> str:
    return f"list_sort(list({value}))[CAST(floor(CAST({frac} AS DOUBLE) * (count(*) - 1)) AS BIGINT) + 1]"


# ---------------------------------------------------------------------------


def query_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of every kind per UTC day over the whole table."""
    return R.query_usage(events(spark, tables_dir), "day", period="all")


DAILY_EVENT_COUNTS_SQL = f"""
SELECT {_DAY} AS bucket, count(*) AS count FROM usage_events GROUP BY 1 ORDER BY 1
"""


def query_usage_by_user_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Events of every kind per user over the last thirty days."""
    return R.query_usage(events(spark, tables_dir), "user", period="30d", as_of=as_of)


EVENTS_PER_USER_30D_SQL = """
SELECT "user" AS bucket, count(*) AS count FROM usage_events
WHERE ts >= TIMESTAMPTZ '2026-10-03 00:00:00+00' GROUP BY 1 ORDER BY 1
"""


def top_tools_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used tools."""
    return R.top_tools(events(spark, tables_dir), 10, period="all")


TOP_TEN_TOOLS_SQL = """
SELECT tool, count(*) AS count FROM usage_events
WHERE event = 'tool_use' AND tool IS NOT NULL GROUP BY tool ORDER BY count DESC, tool LIMIT 10
"""


def sessions_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most recently started sessions."""
    return R.sessions_summary(events(spark, tables_dir), 50, period="all")


RECENT_SESSIONS_SQL = """
SELECT session_id,
       (arg_min(struct_pack(u := "user", p := project), struct_pack(t := ts, u := "user", p := project))).u AS "user",
       (arg_min(struct_pack(u := "user", p := project), struct_pack(t := ts, u := "user", p := project))).p AS project,
       count(*) AS events, count(*) FILTER (WHERE event = 'tool_use') AS tool_uses,
       min(ts) AS started, max(ts) AS ended,
       CAST(trunc((epoch_ms(max(ts)) - epoch_ms(min(ts))) / 1000) AS BIGINT) AS duration_s
FROM usage_events GROUP BY session_id ORDER BY started DESC, session_id LIMIT 50
"""


def _token_sql(bucket: str, where: str = "") -> str:
    return f"""
SELECT {bucket} AS bucket, CAST(sum(tokens_in) AS BIGINT) AS tokens_in, CAST(sum(tokens_out) AS BIGINT) AS tokens_out,
       CAST(sum(cache_read) AS BIGINT) AS cache_read, CAST(sum(cache_write) AS BIGINT) AS cache_write,
       CAST(sum({_TOTAL}) AS BIGINT) AS total,
       CAST(round(sum(coalesce(cost_usd, 0)), 4) AS DECIMAL(28,4)) AS cost_usd, count(*) AS messages
FROM usage_events WHERE event = 'message' {where} GROUP BY 1 ORDER BY 1
"""


def token_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and cost totals of messages per UTC day."""
    return R.token_usage(events(spark, tables_dir), "day", period="all")


DAILY_TOKENS_SQL = _token_sql(_DAY)


def token_usage_by_model_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Token and cost totals of messages per model over the last thirty days."""
    return R.token_usage(events(spark, tables_dir), "model", period="30d", as_of=as_of)


MODEL_TOKENS_30D_SQL = _token_sql("model", "AND ts >= TIMESTAMPTZ '2026-10-03 00:00:00+00'")


def token_usage_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and cost totals of messages per source."""
    return R.token_usage(events(spark, tables_dir), "source", period="all")


SOURCE_TOKENS_SQL = _token_sql("source")


def token_usage_by_task_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and cost totals of messages per task, the untracked NULL bucket included."""
    return R.token_usage(events(spark, tables_dir), "task_id", period="all")


TASK_TOKENS_SQL = _token_sql("task_id")


def token_usage_by_user_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Assistant-transcript message tokens per user over the last seven days (chargeback)."""
    return R.token_usage(events(spark, tables_dir), "user", source="claude-code", period="7d", as_of=as_of)


USER_TOKENS_7D_SQL = _token_sql(
    '"user"', "AND source = 'claude-code' AND ts >= TIMESTAMPTZ '2026-10-26 00:00:00+00'"
)


def _latency_sql(bucket: str) -> str:
    lat = _meta_long("latency_ms")
    return f"""
SELECT {bucket} AS bucket, count(*) AS turns,
       CAST(floor((2 * sum(lat) + count(*)) / (2 * count(*))) AS BIGINT) AS avg_ms,
       {_pct_sql('lat', bucket, 0.5)} AS p50_ms,
       {_pct_sql('lat', bucket, 0.95)} AS p95_ms,
       max(lat) AS max_ms
FROM (SELECT *, {lat} AS lat FROM usage_events WHERE event = 'message') WHERE lat IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def latency_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn latency of messages per UTC day."""
    return R.latency_stats(events(spark, tables_dir), "day", period="all")


DAILY_LATENCY_SQL = _latency_sql(_DAY)


def latency_stats_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn latency of messages per model."""
    return R.latency_stats(events(spark, tables_dir), "model", period="all")


MODEL_LATENCY_SQL = _latency_sql("model")


def tool_stats_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most used tools."""
    return R.tool_stats_top(events(spark, tables_dir), 15, period="all")


TOP_FIFTEEN_TOOLS_SQL = """
SELECT tool, count(*) AS uses FROM usage_events
WHERE event = 'tool_use' AND tool IS NOT NULL GROUP BY tool ORDER BY uses DESC, tool LIMIT 15
"""


def tool_stats_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row tool summary with the error rate."""
    return R.tool_stats_summary(events(spark, tables_dir), period="all")


TOOL_SUMMARY_SQL = f"""
SELECT tool_uses, errors, web_search, web_fetch,
       CASE WHEN tool_uses > 0 THEN {_round_double('errors / tool_uses', 4)} ELSE 0.0 END AS error_rate
FROM (SELECT count(*) FILTER (WHERE event = 'tool_use') AS tool_uses,
             count(*) FILTER (WHERE event = 'error') AS errors,
             CAST(coalesce(sum(CASE WHEN event = 'message' THEN {_meta_long('web_search')} END), 0) AS BIGINT) AS web_search,
             CAST(coalesce(sum(CASE WHEN event = 'message' THEN {_meta_long('web_fetch')} END), 0) AS BIGINT) AS web_fetch
      FROM usage_events)
"""


def tool_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tool statistics reply as one row."""
    return R.tool_stats(events(spark, tables_dir), 15, period="all")


def stop_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of message stop reasons."""
    return R.stop_reasons(events(spark, tables_dir), period="all")


STOP_REASONS_SQL = f"""
SELECT {_meta_text('stop_reason')} AS stop_reason, count(*) AS count FROM usage_events
WHERE event = 'message' GROUP BY 1 ORDER BY count DESC, stop_reason NULLS FIRST
"""


def _productivity_sql(bucket_key: str) -> str:
    sums = ", ".join(
        f"CAST(sum({_meta_long(key)}) AS BIGINT) AS {name}" for name, key in R.PRODUCTIVITY_SUMS
    )
    return f"""
SELECT *, {_round_double('lines_accepted / CASE WHEN lines_added <> 0 THEN lines_added END', 3)} AS line_accept_rate,
          {_round_double('tabs_accepted / CASE WHEN tabs_shown <> 0 THEN tabs_shown END', 3)} AS tab_accept_rate
FROM (SELECT {_meta_text(bucket_key)} AS bucket, {sums}
      FROM usage_events WHERE event = 'productivity' GROUP BY 1) ORDER BY bucket
"""


def productivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editor productivity per `meta.day`."""
    return R.productivity(events(spark, tables_dir), "day", period="all")


DAILY_PRODUCTIVITY_SQL = _productivity_sql("day")


def productivity_by_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editor productivity per user e-mail."""
    return R.productivity(events(spark, tables_dir), "user", period="all")


USER_PRODUCTIVITY_SQL = _productivity_sql("email")


_BY_TASK_COLUMNS = f"""count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event = 'message') AS messages,
       count(*) FILTER (WHERE event = 'tool_use') AS tool_uses,
       count(*) FILTER (WHERE event = 'error') AS errors,
       CAST(sum({_TOTAL}) AS BIGINT) AS tokens, min(ts) AS first_seen, max(ts) AS last_seen"""


def by_task_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effort of the thirty costliest tasks."""
    return R.by_task(events(spark, tables_dir), 30, period="all")


COSTLIEST_TASKS_SQL = f"""
SELECT task_id, {_BY_TASK_COLUMNS} FROM usage_events WHERE task_id IS NOT NULL
GROUP BY task_id ORDER BY tokens DESC, task_id LIMIT 30
"""


def untracked_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and tokens of messages without a task."""
    return R.untracked_usage(events(spark, tables_dir), period="all")


UNTRACKED_MESSAGES_SQL = f"""
SELECT count(DISTINCT session_id) AS sessions, CAST(sum({_TOTAL}) AS BIGINT) AS tokens
FROM usage_events WHERE event = 'message' AND task_id IS NULL
"""


def task_effort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effort reply: the thirty costliest tasks plus the untracked row."""
    return R.task_effort(events(spark, tables_dir), 30, period="all")


EFFORT_REPLY_SQL = f"""
SELECT * FROM (SELECT true AS tracked, task_id, {_BY_TASK_COLUMNS} FROM usage_events WHERE task_id IS NOT NULL
               GROUP BY task_id ORDER BY tokens DESC, task_id LIMIT 30)
UNION ALL
SELECT false, NULL, count(DISTINCT session_id), NULL, NULL, NULL, CAST(sum({_TOTAL}) AS BIGINT), NULL, NULL
FROM usage_events WHERE event = 'message' AND task_id IS NULL
"""


def tokens_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked plus untracked tokens against all message tokens."""
    return R.tokens_reconciliation(events(spark, tables_dir), period="all")


TOKEN_GAP_SQL = f"""
SELECT *, tracked_tokens + untracked_tokens - message_tokens AS gap FROM (
  SELECT CAST(coalesce(sum({_TOTAL}) FILTER (WHERE task_id IS NOT NULL), 0) AS BIGINT) AS tracked_tokens,
         CAST(coalesce(sum({_TOTAL}) FILTER (WHERE event = 'message' AND task_id IS NULL), 0) AS BIGINT) AS untracked_tokens,
         CAST(coalesce(sum({_TOTAL}) FILTER (WHERE event = 'message'), 0) AS BIGINT) AS message_tokens
  FROM usage_events)
"""


def rank_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles of output tokens per user over message events."""
    return R.rank_percentiles_report(events(spark, tables_dir), ["user"], "tokens_out", (50, 95))


USER_OUTPUT_PERCENTILES_SQL = """
SELECT "user", count(*) AS n, avg(tokens_out) AS mean, max(tokens_out) AS max,
       list_sort(list(tokens_out))[(50 * (count(*) - 1)) // 100 + 1] AS p50,
       list_sort(list(tokens_out))[(95 * (count(*) - 1)) // 100 + 1] AS p95
FROM usage_events WHERE event = 'message' GROUP BY 1
"""


def task_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals of every task."""
    return R.task_summary(events(spark, tables_dir))


TASK_TOTALS_SQL = f"""
SELECT task_id, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event = 'message') AS messages,
       count(*) FILTER (WHERE event = 'tool_use') AS tool_uses,
       count(*) FILTER (WHERE event = 'error') AS errors,
       CAST(sum(tokens_in) AS BIGINT) AS tokens_in, CAST(sum(tokens_out) AS BIGINT) AS tokens_out,
       CAST(sum(cache_read) AS BIGINT) AS cache_read, CAST(sum(cache_write) AS BIGINT) AS cache_write,
       CAST(sum({_TOTAL}) AS BIGINT) AS tokens_total, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT {_DAY}) AS days_active
FROM usage_events WHERE task_id IS NOT NULL GROUP BY task_id
"""


def task_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's messages and tokens per model."""
    return R.task_by_model(events(spark, tables_dir))


TASK_MODELS_SQL = f"""
SELECT task_id, model, count(*) AS messages, CAST(sum({_TOTAL}) AS BIGINT) AS tokens
FROM usage_events WHERE event = 'message' AND task_id IS NOT NULL
GROUP BY task_id, model ORDER BY task_id, tokens DESC, model NULLS FIRST
"""


def task_top_tools_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's eight most used tools."""
    return R.task_top_tools(events(spark, tables_dir))


TASK_TOOLS_SQL = """
SELECT * FROM (
  SELECT task_id, tool, count(*) AS uses,
         CAST(row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, tool) AS INTEGER) AS rank
  FROM usage_events WHERE event = 'tool_use' AND task_id IS NOT NULL AND tool IS NOT NULL
  GROUP BY task_id, tool)
WHERE rank <= 8
"""


def task_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's message latency."""
    return R.task_latency(events(spark, tables_dir))


TASK_LATENCY_SQL = f"""
WITH s AS (SELECT task_id, {_meta_long('latency_ms')} AS lat FROM usage_events
           WHERE event = 'message' AND task_id IS NOT NULL),
     agg AS (SELECT task_id, {_pct_sql('lat', 'task_id', 0.5)} AS p50_ms, {_pct_sql('lat', 'task_id', 0.95)} AS p95_ms,
                    CAST(floor((2 * sum(lat) + count(*)) / (2 * count(*))) AS BIGINT) AS avg_ms
             FROM s WHERE lat IS NOT NULL GROUP BY task_id)
SELECT t.task_id, agg.p50_ms, agg.p95_ms, agg.avg_ms
FROM (SELECT DISTINCT task_id FROM usage_events WHERE task_id IS NOT NULL) t LEFT JOIN agg USING (task_id)
"""


def task_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested drill-down of every task."""
    return R.task_stats(events(spark, tables_dir))


def filter_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing messages of the single local user: user 'self', source 'cursor', event 'message'."""
    return filter_events(events(spark, tables_dir), user="self", source="cursor", event="message")


SELF_BILLING_MESSAGES_SQL = """
SELECT * FROM usage_events WHERE "user" = 'self' AND source = 'cursor' AND event = 'message'
"""


def filter_period_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Events of the seven-day report period, whole cutoff day included."""
    return filter_period(events(spark, tables_dir), "7d", as_of)


SEVEN_DAY_PERIOD_SQL = """
SELECT * FROM usage_events WHERE ts >= TIMESTAMPTZ '2026-10-26 00:00:00+00'
"""


def read_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table, unchanged."""
    return events(spark, tables_dir)


ALL_EVENTS_SQL = "SELECT * FROM usage_events"


def token_usage_by_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and cost totals of messages per project over all time; billing rows have no project."""
    return R.token_usage(events(spark, tables_dir), "project", period="all")


PROJECT_TOKENS_SQL = _token_sql("project")


def query_usage_by_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event kind over the whole table."""
    return R.query_usage(events(spark, tables_dir), "event", period="all")


EVENTS_PER_KIND_SQL = """
SELECT event AS bucket, count(*) AS count FROM usage_events GROUP BY 1 ORDER BY 1
"""


def cost_by_model_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message tokens and cost per UTC day and model, for spend tracking."""
    return R.cost_by_model_day(events(spark, tables_dir))


DAILY_MODEL_COST_SQL = f"""
SELECT {_DAY} AS day, model, CAST(sum(tokens_in) AS BIGINT) AS tokens_in, CAST(sum(tokens_out) AS BIGINT) AS tokens_out,
       CAST(sum(cache_read) AS BIGINT) AS cache_read, CAST(sum(cache_write) AS BIGINT) AS cache_write,
       CAST(sum({_TOTAL}) AS BIGINT) AS total,
       CAST(round(sum(coalesce(cost_usd, 0)), 4) AS DECIMAL(28,4)) AS cost_usd, count(*) AS messages
FROM usage_events WHERE event = 'message' GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


def tool_errors_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tool uses, tool errors and the error rate per UTC day."""
    return R.tool_errors_by_day(events(spark, tables_dir))


DAILY_TOOL_ERRORS_SQL = f"""
SELECT day, tool_uses, errors,
       CASE WHEN tool_uses > 0 THEN {_round_double('errors / tool_uses', 4)} ELSE 0.0 END AS error_rate
FROM (SELECT {_DAY} AS day, count(*) FILTER (WHERE event = 'tool_use') AS tool_uses,
             count(*) FILTER (WHERE event = 'error') AS errors
      FROM usage_events WHERE event IN ('tool_use', 'error') GROUP BY 1)
ORDER BY day
"""


def sessions_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sessions, sessions with a message, and messages per UTC day."""
    return R.sessions_by_day(events(spark, tables_dir))


DAILY_SESSIONS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE event = 'message') AS message_sessions,
       count(*) FILTER (WHERE event = 'message') AS messages
FROM usage_events GROUP BY 1 ORDER BY 1
"""


# Dollars per million input, output, cache-read and cache-write tokens of each model.
MODEL_PRICES = {
    "atlas-large-2026-06": ("4", "20", "0.4", "5"),
    "atlas-large-2026-01": ("12", "60", "1.2", "15"),
    "atlas-medium-2026-04": ("2", "10", "0.2", "2.5"),
    "atlas-small-2025-11": ("0.5", "2", "0.05", "0.6"),
}


def task_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every task: billed cost, and transcript tokens at the price of their model."""
    return R.task_cost(events(spark, tables_dir), MODEL_PRICES)


def _listed_cost_sql() -> str:
    counters = ("tokens_in", "tokens_out", "cache_read", "cache_write")
    cases = " ".join(
        f"WHEN '{model}' THEN " + " + ".join(
            f"{c} * {Decimal(dollars) / 1_000_000:.12f}" for c, dollars in zip(counters, prices)
        )
        for model, prices in MODEL_PRICES.items()
    )
    return f"CASE WHEN source = 'claude-code' THEN CASE model {cases} END END"


TASK_COST_SQL = f"""
SELECT task_id, count(*) AS messages, CAST(sum({_TOTAL}) AS BIGINT) AS tokens,
       CAST(round(coalesce(sum(cost), 0), 4) AS DECIMAL(28,4)) AS cost_usd,
       count(*) FILTER (WHERE cost IS NULL) AS unpriced_messages,
       CAST(coalesce(sum({_TOTAL}) FILTER (WHERE cost IS NULL), 0) AS BIGINT) AS unpriced_tokens
FROM (SELECT *, coalesce(cost_usd, {_listed_cost_sql()}) AS cost FROM usage_events WHERE event = 'message')
GROUP BY task_id
"""


def precompute_reports_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Write every grouped report for every period, grouping and source as one table; return it as written."""
    out = out_dir or run_dir(spark, "fixed_reports")
    ev = events(spark, tables_dir)
    daily = stage(spark, daily_totals(ev, as_of), "daily_totals")
    report_table(ev, daily, as_of).write.parquet(out)
    return spark.read.parquet(out)
