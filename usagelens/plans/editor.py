"""Editor-feed jobs: billing pages, daily productivity pulls, end-of-turn payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import editor as ED
from usagelens.operators.events import first_arrivals
from usagelens.operators.filters import as_instant
from usagelens.operators.tasks import read_hook_payloads
from usagelens.plans.transcripts import landed_payloads
from usagelens.session import configure, stage
from usagelens.sources.tables import read_daily_page_table, read_usage_page_table, table_path

# End of the billing backfill window; it starts thirty days earlier, both ends inclusive.
BACKFILL_END = "2026-11-02T00:00:00Z"
BACKFILL_DAYS = 30

_USAGE_COLUMNS = (
    "page_id", "pull_id", "pulled_at", "position", "timestamp", "conversation_id", "model", "user_email",
    "charged_cents", "kind", "is_headless", "input_tokens", "output_tokens", "cache_read_tokens",
    "cache_write_tokens",
)
_MESSAGE_COLUMNS = (
    "page_id", "position", "ext_id", "ts", "session_id", "model", "tokens_in", "tokens_out", "cache_read",
    "cache_write", "cost_usd", "cursor_email", "kind", "is_headless",
)


def backfill_range(end: str = BACKFILL_END, days: int = BACKFILL_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """The closed billing window: `days` days up to `end`."""
    stop = as_instant(end)
    return stop - dt.timedelta(days=days), stop


def usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened billing usage rows of every landed page."""
    configure(spark)
    return ED.read_usage_pages(read_usage_page_table(spark, table_path(tables_dir, "usage_pages")))


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened daily productivity rows of every landed pull."""
    configure(spark)
    return ED.read_daily_pages(read_daily_page_table(spark, table_path(tables_dir, "daily_pages")))


def read_usage_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed billing usage event, with its page."""
    return usage_rows(spark, tables_dir).select(*_USAGE_COLUMNS)


def usage_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplication key of every landed billing row."""
    rows = usage_rows(spark, tables_dir)
    return rows.select("page_id", "position", ED.usage_fingerprint(rows).alias("ext_id"))


def usage_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed billing row as a message event's fields."""
    return ED.usage_messages(usage_rows(spark, tables_dir)).select(*_MESSAGE_COLUMNS)


def filter_usage_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing rows of the thirty-day window, owner pulls keeping only their owner's rows."""
    start, end = backfill_range()
    return ED.filter_usage_rows(usage_rows(spark, tables_dir), start, end, F.col("owner_email")).select(
        "page_id", "position", "timestamp_ms", "user_email"
    )


def dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing messages with repeated pulls collapsed to the first arrival per key."""
    return distinct_messages(spark, tables_dir).select(*_MESSAGE_COLUMNS)


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fields of the billing messages, the first arrival of each key."""
    msgs = ED.usage_messages(usage_rows(spark, tables_dir)).withColumn(
        "_order", F.struct("pulled_at", "page_id", "position")
    ).withColumn("source", F.lit("cursor"))
    return first_arrivals(msgs)


def editor_task_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed tokens and cost of the editor per task that people were working on."""
    messages = stage(spark, distinct_messages(spark, tables_dir), "billed_messages")
    return ED.editor_task_cost(messages, ED.stop_events(stop_payloads(spark, tables_dir)))


def read_daily_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and day of every landed daily pull."""
    return daily_rows(spark, tables_dir).drop("start_ms", "end_ms")


def productivity_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed daily row as a productivity event's fields."""
    return ED.productivity_events(daily_rows(spark, tables_dir)).drop("pulled_at")


def stop_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct end-of-turn payloads; stops are picked before deduplication, since copies are equal rows."""
    return read_hook_payloads(landed_payloads(spark, tables_dir).where(F.col("kind") == "stop"))


def stop_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every end-of-turn payload as a stop event's fields."""
    return ED.stop_events(stop_payloads(spark, tables_dir)).drop("received_at", "conversation_id", "user_email")


# DuckDB statements of the same jobs, over the landed tables registered as views.

_USAGE_ROWS_SQL = """
SELECT page_id, pull_id, pulled_at, owner_email, start_ms, end_ms, position, e."timestamp" AS "timestamp",
       e.conversationId AS conversation_id, e.model AS model, e.userEmail AS user_email,
       e.chargedCents AS charged_cents, e.kind AS kind, e.isHeadless AS is_headless,
       e.tokenUsage.inputTokens AS input_tokens, e.tokenUsage.outputTokens AS output_tokens,
       e.tokenUsage.cacheReadTokens AS cache_read_tokens, e.tokenUsage.cacheWriteTokens AS cache_write_tokens
FROM (SELECT *, unnest(usageEvents) AS e, CAST(generate_subscripts(usageEvents, 1) - 1 AS INTEGER) AS position
      FROM usage_pages)
"""

_FINGERPRINT_SQL = """'cursor:' || substr(sha1(concat_ws('|', coalesce("timestamp", ''), coalesce(conversation_id, ''),
    coalesce(model, ''), coalesce(user_email, ''),
    coalesce(regexp_replace(regexp_replace(CAST(charged_cents AS VARCHAR), '0+$', ''), '\\.$', ''), ''))), 1, 24)"""

# The billing window in epoch milliseconds: 1790985600000 is 2026-10-03T00:00:00Z and 1793577600000 is
# 2026-11-02T00:00:00Z, the backfill range above.
EPOCH_MS_SQL = """(CASE WHEN regexp_full_match("timestamp", '-?[0-9]{1,18}') THEN TRY_CAST("timestamp" AS BIGINT) END)"""

BILLING_MESSAGES_SQL = f"""
SELECT page_id, position, {_FINGERPRINT_SQL} AS ext_id,
       make_timestamp_ms({EPOCH_MS_SQL}) AS ts,
       coalesce(conversation_id, 'unknown') AS session_id, model,
       coalesce(input_tokens, 0) AS tokens_in, coalesce(output_tokens, 0) AS tokens_out,
       coalesce(cache_read_tokens, 0) AS cache_read, coalesce(cache_write_tokens, 0) AS cache_write,
       CAST(charged_cents / 100 AS DECIMAL(18,8)) AS cost_usd, user_email AS cursor_email, kind, is_headless,
       pulled_at
FROM ({_USAGE_ROWS_SQL})
"""

FLAT_USAGE_PAGES_SQL = f"""
SELECT {", ".join(_USAGE_COLUMNS)} FROM ({_USAGE_ROWS_SQL})
"""

USAGE_KEYS_SQL = f"""
SELECT page_id, position, {_FINGERPRINT_SQL} AS ext_id FROM ({_USAGE_ROWS_SQL})
"""

USAGE_MESSAGE_FIELDS_SQL = f"""
SELECT {", ".join(_MESSAGE_COLUMNS)} FROM ({BILLING_MESSAGES_SQL})
"""

USAGE_ROWS_IN_WINDOW_SQL = f"""
SELECT page_id, position, {EPOCH_MS_SQL} AS timestamp_ms, user_email FROM ({_USAGE_ROWS_SQL})
WHERE {EPOCH_MS_SQL} BETWEEN 1790985600000 AND 1793577600000
  AND (owner_email IS NULL OR user_email IS NULL OR user_email = '' OR user_email = owner_email)
"""

FIRST_BILLING_ARRIVALS_SQL = f"""
SELECT {", ".join(_MESSAGE_COLUMNS)} FROM ({BILLING_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY pulled_at, page_id, position) = 1
"""

_DAILY_ROWS_SQL = """
SELECT pull_id, pulled_at, position, d.userId AS user_id, d.email AS email, d."day" AS "day", d.date AS date,
       d.mostUsedModel AS most_used_model, d.totalLinesAdded AS total_lines_added,
       d.totalLinesDeleted AS total_lines_deleted, d.acceptedLinesAdded AS accepted_lines_added,
       d.acceptedLinesDeleted AS accepted_lines_deleted, d.totalApplies AS total_applies,
       d.totalAccepts AS total_accepts, d.totalRejects AS total_rejects, d.totalTabsShown AS total_tabs_shown,
       d.totalTabsAccepted AS total_tabs_accepted, d.chatRequests AS chat_requests,
       d.agentRequests AS agent_requests, d.composerRequests AS composer_requests
FROM (SELECT *, unnest(data) AS d, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS position FROM daily_pages)
"""

FLAT_DAILY_PAGES_SQL = _DAILY_ROWS_SQL

DAILY_EVENT_FIELDS_SQL = f"""
SELECT pull_id, position,
       'cursor-daily:' || coalesce(user_id, 'undefined') || ':' || coalesce("day", 'undefined') AS ext_id,
       'daily:' || coalesce("day", 'undefined') AS session_id,
       coalesce(CASE WHEN regexp_full_match(date, '[0-9]+') THEN make_timestamp_ms(TRY_CAST(date AS BIGINT))
                     ELSE timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END,
                CAST(TRY_STRPTIME("day", '%Y-%m-%d') AS TIMESTAMP)) AS ts,
       most_used_model AS model, email, "day",
       coalesce(total_lines_added, 0) AS lines_added, coalesce(total_lines_deleted, 0) AS lines_deleted,
       coalesce(accepted_lines_added, 0) AS accepted_lines_added,
       coalesce(accepted_lines_deleted, 0) AS accepted_lines_deleted, coalesce(total_applies, 0) AS applies,
       coalesce(total_accepts, 0) AS accepts, coalesce(total_rejects, 0) AS rejects,
       coalesce(total_tabs_shown, 0) AS tabs_shown, coalesce(total_tabs_accepted, 0) AS tabs_accepted,
       coalesce(chat_requests, 0) AS chat_requests, coalesce(agent_requests, 0) AS agent_requests,
       coalesce(composer_requests, 0) AS composer_requests
FROM ({_DAILY_ROWS_SQL})
"""
