"""Ingest jobs: append each feed's new events to an event table, or rebuild it.

Every job writes into an event table under the shared folder: by default a
fresh one per run, layered on the landed `usage_events.parquet`, so that a
run adds to what earlier ingests stored.  Jobs return the rows they wrote,
read back from storage.  The writer's clock is `INGEST_NOW` unless given.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.json import parse_json_text
from usagelens.functions.tasks import DEFAULT_TASK_PATTERN
from usagelens.operators import editor as ED
from usagelens.operators import events as EV
from usagelens.operators import reports as R
from usagelens.operators import transcripts as TR
from usagelens.operators.tasks import read_hook_payloads
from usagelens.plans.editor import (
    EPOCH_MS_SQL,
    BILLING_MESSAGES_SQL,
    BACKFILL_END,
    DAILY_EVENT_FIELDS_SQL,
    backfill_range,
    daily_rows,
    stop_payloads,
    usage_rows,
)
from usagelens.plans.reports import events
from usagelens.plans.transcripts import attributed_events, facts
from usagelens.schema import EVENT_COLUMNS
from usagelens.session import configure, run_dir, stage, staging
from usagelens.sources.event_table import EventTable
from usagelens.sources.json_feeds import FEEDS, read_json_feed, records, unreadable
from usagelens.sources.latest import LatestRows
from usagelens.sources.tables import read_usage_page_table, table_path
from usagelens.sources.transcripts import read_lines_from, read_transcript_files, transcript_files

# The writer's clock: fills a missing event time.
INGEST_NOW = "2026-11-02T12:00:00Z"

# Task keys of the organisation's own projects, whatever follows them.
PROJECT_KEY_PATTERN = r"(?:^|[^A-Za-z0-9])((?:AUTH|CORE|DATA|INFRA|ML2|MOB|OPS|PAY|QA|SRE|UX|WEB)-[0-9]+)"


def event_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> EventTable:
    """The event table a job appends to, on top of the landed stored events."""
    configure(spark)
    return EventTable(spark, path or f"{run_dir(spark, 'events')}", base=table_path(tables_dir, "usage_events"))


def backfill_transcript_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript events as a backfill sees them: tasks from each line's own branch only."""
    return TR.transcript_events(facts(spark, tables_dir, with_hooks=False))


def backfill_transcripts_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None,
                             now: str = INGEST_NOW) -> DataFrame:
    """Append every landed transcript line's new events; return the rows written.

    An ingest report of offered and written rows per source and event is
    written next to the table, under the append's batch id.
    """
    table = table or event_table(spark, tables_dir)
    batch = stage(spark, backfill_transcript_events(spark, tables_dir), "transcript_batch")
    batch_id = uuid.uuid4().hex
    written = table.append(batch, now, batch_id)
    EV.ingest_report(batch, written).write.parquet(f"{table.path}/reports/transcripts/batch_id={batch_id}")
    return written


def backfill_transcript_files_job(spark: SparkSession, files_dir: str, table: EventTable | None = None,
                                  now: str = INGEST_NOW) -> DataFrame:
    """Append the new events of every `*.jsonl` transcript below a folder; report per file what was read and written.

    `transcript_id` is the file's path.  `lines` counts all lines, `skipped` those that are
    blank or not one JSON value, `sent` the events found and `inserted` those stored now.
    A missing folder gives no rows.
    """
    configure(spark)
    table = table or EventTable(spark, run_dir(spark, "events"))
    found = read_transcript_files(spark, files_dir)
    read = found.groupBy("transcript_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(parse_json_text("line").isNull()).alias("skipped")
    )
    fields = stage(spark, TR.event_fields(found), "line_fields")
    batch = stage(spark, TR.transcript_events(TR.line_facts(fields)), "transcript_batch")
    report = EV.transcript_report(batch, table.append(batch, now))
    return read.join(report, "transcript_id", "left").fillna(0, ["sent", "inserted"])


#: How far each file was read, and its last timestamped line.
FILE_SCHEMA = "transcript_id string, position long, mark struct<line_no: long, ts: timestamp>"


def tail_transcript_files_job(spark: SparkSession, files_dir: str, table: EventTable | None = None,
                              now: str = INGEST_NOW) -> DataFrame:
    """Append the events of the lines that were added to `*.jsonl` transcripts since the last run on `table`.

    Only complete lines are read, from where the last run stopped; latency goes on from
    its last timestamped line.  A file that became shorter is read from its start again.
    Where each file was left is kept next to the table and moves on only after the events
    are written, so a run that failed is simply repeated.  Returns the rows written.
    """
    configure(spark)
    table = table or EventTable(spark, run_dir(spark, "events"))
    places = LatestRows(spark, f"{table.path}/files", "transcript_id", FILE_SCHEMA)
    run = places.next_run()
    with staging(spark):
        known = places.before(run)
        files = transcript_files(spark, files_dir).join(known, "transcript_id", "left")
        goes_on = F.col("position") <= F.col("length")
        files = stage(
            spark,
            files.select("transcript_id", "length", F.when(goes_on, F.col("position")).otherwise(0).cast("long").alias("start"),
                         F.when(goes_on, F.col("mark")).alias("mark"), F.col("position").alias("before")),
            "transcript_files",
        )
        lines = stage(spark, read_lines_from(files.select("transcript_id", "length", "start")), "new_lines")
        fields = stage(spark, TR.event_fields(lines), "line_fields")
        facts_since = TR.line_facts(fields, files.where("mark IS NOT NULL").select("transcript_id", "mark"))
        batch = stage(spark, TR.transcript_events(facts_since), "transcript_batch")
        written = table.append(batch, now, f"files-{run}", writer="files")
        ends = lines.groupBy("transcript_id").agg(F.max("position").alias("end"))
        marks = TR.last_marks(fields).select("transcript_id", F.col("mark").alias("last"))
        moved = files.join(ends, "transcript_id", "left").join(marks, "transcript_id", "left").select(
            "transcript_id", F.coalesce("end", "start").alias("position"), F.coalesce("last", "mark").alias("mark"), "before"
        )
        places.write(moved.where("NOT position <=> before").drop("before"), run)
    return written


def tailed_events(table: EventTable) -> DataFrame:
    """All events that `tail_transcript_files_job` appended, with `run` (from 1), `transcript_id` and `latency_ms`."""
    rows = table.appended().where(F.col("writer") == "files")
    return rows.select(
        (F.substring_index("batch_id", "-", -1).cast("int") + 1).alias("run"),
        F.col("arrival")[0].alias("transcript_id"),
        *EVENT_COLUMNS,
        R.latency_ms().alias("latency_ms"),
    )


def ingest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered and newly written transcript events per source and event, against the stored table."""
    batch = stage(spark, attributed_events(spark, tables_dir), "transcript_batch")
    written = EV.events_to_write(batch, events(spark, tables_dir), INGEST_NOW)
    return EV.ingest_report(batch, written)


def with_event_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript events completed with the writer's defaults."""
    return EV.with_event_defaults(attributed_events(spark, tables_dir), INGEST_NOW).select(*EVENT_COLUMNS)


def new_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript events whose producer key is not yet stored.

    The events are staged, as their keys are looked up apart from the rows.
    """
    batch = stage(spark, attributed_events(spark, tables_dir).select(*EVENT_COLUMNS), "transcript_batch")
    return EV.new_events(batch, events(spark, tables_dir))


def append_events_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Re-offer the stored events, in event_id order, to a table holding those before October.

    A replay of an earlier delivery: only keyless rows and keys first stored
    from October on are written again.
    """
    configure(spark)
    stored = events(spark, tables_dir)
    if table is None:
        seed = f"{run_dir(spark, 'events')}"
        stored.where(F.col("ts") < F.lit("2026-10-01 00:00:00").cast("timestamp")).write.parquet(f"{seed}/seed")
        table = EventTable(spark, f"{seed}/table", base=f"{seed}/seed")
    batch = stored.withColumn("_order", F.col("event_id")).drop("event_id")
    return table.append(batch, INGEST_NOW)


def validate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events with the schema rules each one breaks."""
    return EV.validate_events(events(spark, tables_dir))


def quarantine_invalid_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stored events to `part=clean` and `part=quarantine`, in one pass; return quarantined rows per reason."""
    out = out_dir or run_dir(spark, "quarantine")
    EV.tagged_valid(events(spark, tables_dir)).write.partitionBy("part").parquet(out)
    return EV.violation_counts(spark.read.parquet(out).where("part = 'quarantine'"))


def billing_backfill_events(spark: SparkSession, tables_dir: str, end: str = BACKFILL_END) -> DataFrame:
    """Billing messages of the thirty days before `end`, whatever page carried them."""
    start, stop = backfill_range(end)
    rows = ED.filter_usage_rows(usage_rows(spark, tables_dir), start, stop)
    return ED.usage_message_events(ED.usage_messages(rows))


def backfill_billing_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Append thirty days of billing messages not stored yet; return the rows written."""
    table = table or event_table(spark, tables_dir)
    return table.append(billing_backfill_events(spark, tables_dir), INGEST_NOW)


def daily_events(spark: SparkSession, tables_dir: str, real_users: bool = False) -> DataFrame:
    """Stored-shape productivity events of every landed daily row."""
    return ED.productivity_stored_events(ED.productivity_events(daily_rows(spark, tables_dir)), real_users)


def ingest_daily_productivity_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Append each user's day at its first pull; return the rows written."""
    table = table or event_table(spark, tables_dir)
    return table.append(daily_events(spark, tables_dir), INGEST_NOW)


def restate_productivity_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Replace stored productivity, which froze at a day's first pull, by the day's final totals; return them.

    `replaced` tells whether the table held that user's day before.  Other rows stay as
    they are, and another run changes nothing.
    """
    table = table or event_table(spark, tables_dir)
    stored = table.read()
    days = ED.final_productivity(daily_rows(spark, tables_dir))
    known = stored.where("source = 'cursor' AND ext_id IS NOT NULL").select("ext_id", F.lit(True).alias("replaced"))
    final = stage(
        spark, days.join(known.distinct(), "ext_id", "left").fillna(False, ["replaced"]), "final_productivity"
    )
    restated = EV.as_events(EV.with_event_defaults(ED.productivity_stored_events(final), INGEST_NOW))
    others = stored.join(restated.select("source", "ext_id"), ["source", "ext_id"], "left_anti")
    table.replace(EV.as_events(others).unionByName(restated))
    return final.drop("pulled_at", "pull_id", "position")


def backfill_editor_usage_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None,
                              end: str = BACKFILL_END) -> DataFrame:
    """Append thirty days of billing and daily productivity; report read and written keys per feed."""
    table = table or event_table(spark, tables_dir)
    start, stop = backfill_range(end)
    tokens = billing_backfill_events(spark, tables_dir, end)
    days = daily_rows(spark, tables_dir).where(
        F.col("day").between(start.strftime("%Y-%m-%d"), stop.strftime("%Y-%m-%d"))
    )
    productivity = ED.productivity_stored_events(ED.productivity_events(days))
    report = []
    for feed, batch in (("tokens", tokens), ("productivity", productivity)):
        read = batch.where(F.col("ext_id").isNotNull()).select("ext_id").distinct().count()
        written = table.append(batch, INGEST_NOW).where(F.col("ext_id").isNotNull()).count()
        report.append((feed, read, written))
    return spark.createDataFrame(report, "feed string, read bigint, written bigint")


def ingest_raw_json_job(spark: SparkSession, delivery_dir: str, table: EventTable | None = None) -> DataFrame:
    """Append the new events of the editor's raw JSON files; return the rows written.

    See `usagelens.sources.json_feeds` for the folder.  Files that can't be read are left
    out and listed, with their feed, in `set_aside` next to the table, under the append's
    batch id; once delivered whole, another run picks them up.
    """
    configure(spark)
    table = table or EventTable(spark, run_dir(spark, "events"))
    batch_id = uuid.uuid4().hex
    with staging(spark):
        found = {feed: stage(spark, read_json_feed(spark, delivery_dir, feed), feed) for feed in FEEDS}
        aside = [unreadable(rows).withColumn("feed", F.lit(feed)) for feed, rows in found.items()]
        reduce(DataFrame.unionByName, aside).write.parquet(f"{table.path}/set_aside/batch_id={batch_id}")
        stops = read_hook_payloads(records(found["hook_payloads"]).where("kind = 'stop'"))
        batch = [
            ED.usage_message_events(ED.usage_messages(ED.read_usage_pages(records(found["usage_pages"])))),
            ED.productivity_stored_events(ED.productivity_events(ED.read_daily_pages(records(found["daily_pages"])))),
            ED.stop_stored_events(ED.stop_events(stops)),
        ]
        return table.append(reduce(DataFrame.unionByName, batch), INGEST_NOW, batch_id)


def stop_payload_events(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TASK_PATTERN,
                        real_users: bool = False) -> DataFrame:
    """Stored-shape stop events of every distinct end-of-turn payload."""
    return ED.stop_stored_events(ED.stop_events(stop_payloads(spark, tables_dir), pattern), real_users)


def ingest_stop_payloads_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Append one stop event per generation not stored yet; return the rows written."""
    table = table or event_table(spark, tables_dir)
    return table.append(stop_payload_events(spark, tables_dir), INGEST_NOW)


def live_sync_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of the per-turn sync: stops, owner-filtered live billing rows, and the
    daily rows pulled with them, each feed first-arrival deduplicated."""
    rows = usage_rows(spark, tables_dir).where(F.col("owner_email").isNotNull())
    live = ED.filter_usage_rows(rows, F.col("start_ms"), F.col("end_ms"), F.col("owner_email"))
    billing = ED.usage_message_events(ED.usage_messages(live))
    # Taken from the pages, not their rows: a pull whose billing page is empty still brings daily totals.
    pages = read_usage_page_table(spark, table_path(tables_dir, "usage_pages"))
    live_pulls = pages.where(F.col("owner_email").isNotNull()).select("pull_id").distinct()
    daily = daily_rows(spark, tables_dir).join(live_pulls, "pull_id", "left_semi")
    productivity = ED.productivity_stored_events(ED.productivity_events(daily))
    feeds = [EV.first_arrivals(f) for f in (stop_payload_events(spark, tables_dir), billing, productivity)]
    return feeds[0].unionByName(feeds[1]).unionByName(feeds[2])


def live_editor_sync_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None) -> DataFrame:
    """Append the new stop, live billing and daily events of every editor turn end."""
    table = table or event_table(spark, tables_dir)
    return table.append(live_sync_events(spark, tables_dir), INGEST_NOW)


def rebuild_candidates(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TASK_PATTERN,
                       real_users: bool = False) -> list[DataFrame]:
    """Every landed feed as stored-shape events with its own arrival order.

    Transcript events are staged: rows with and without a key part ways later, and
    would otherwise each be attributed anew.
    """
    return [
        stage(spark, attributed_events(spark, tables_dir, pattern, real_users), "transcript_batch"),
        ED.usage_message_events(ED.usage_messages(usage_rows(spark, tables_dir)), real_users),
        daily_events(spark, tables_dir, real_users),
        stop_payload_events(spark, tables_dir, pattern, real_users),
    ]


def rebuild_event_table_job(spark: SparkSession, tables_dir: str, table: EventTable | None = None,
                            pattern: str = DEFAULT_TASK_PATTERN, real_users: bool = False) -> DataFrame:
    """Rebuild the event table from every landed feed and replace it as a whole.

    Producer keys never collide across feeds (each feed has its own key
    prefix or source), so each feed keeps its first arrivals on its own.
    `pattern` says what a task key looks like; `real_users` names each event's
    person instead of 'self'.
    """
    configure(spark)
    table = table or EventTable(spark, run_dir(spark, "events"))
    parts = [
        EV.as_events(EV.first_arrivals(EV.with_event_defaults(f, INGEST_NOW)))
        for f in rebuild_candidates(spark, tables_dir, pattern, real_users)
    ]
    rebuilt = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return table.replace(rebuilt)


def custom_key_effort_job(spark: SparkSession, tables_dir: str, pattern: str = PROJECT_KEY_PATTERN) -> DataFrame:
    """Rebuild the events under the organisation's own task keys and report the effort of every task."""
    return R.every_task(rebuild_event_table_job(spark, tables_dir, pattern=pattern))


def team_usage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the events with their real users and report the usage of every person over both assistants."""
    return R.team_usage(rebuild_event_table_job(spark, tables_dir, real_users=True))


# DuckDB statements of the same jobs, over the landed tables registered as views.

_STORED = ("ts, source, session_id, \"user\", event, tool, project, task_id, model, tokens_in, tokens_out, "
           "cache_read, cache_write, cost_usd, ext_id, meta")

REOFFERED_EVENTS_SQL = f"""
WITH existing AS (SELECT source, ext_id FROM usage_events
                  WHERE ts < TIMESTAMPTZ '2026-10-01 00:00:00+00' AND ext_id IS NOT NULL),
     offered AS (SELECT * FROM usage_events
                 WHERE ts IS NOT NULL AND source IS NOT NULL AND session_id IS NOT NULL AND "user" IS NOT NULL
                   AND event IS NOT NULL),
     firsts AS (SELECT * FROM offered WHERE ext_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY source, ext_id ORDER BY event_id) = 1)
SELECT {_STORED} FROM offered WHERE ext_id IS NULL
UNION ALL
SELECT {_STORED} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM existing x WHERE x.source = f.source AND x.ext_id = f.ext_id)
"""

_VIOLATIONS = """list_filter([
    CASE WHEN source IS NULL OR source NOT IN ('claude-code', 'cursor', 'other') THEN 'source' END,
    CASE WHEN event IS NULL OR event NOT IN ('session_start', 'prompt', 'tool_use', 'message', 'productivity',
                                             'stop', 'error') THEN 'event' END,
    CASE WHEN coalesce(session_id, '') = '' THEN 'session_id' END,
    CASE WHEN coalesce("user", '') = '' THEN 'user' END,
    CASE WHEN tokens_in < 0 THEN 'tokens_in' END,
    CASE WHEN tokens_out < 0 THEN 'tokens_out' END,
    CASE WHEN cache_read < 0 THEN 'cache_read' END,
    CASE WHEN cache_write < 0 THEN 'cache_write' END,
    CASE WHEN cost_usd < 0 THEN 'cost_usd' END,
    CASE WHEN NOT coalesce(json_valid(meta) AND json_type(meta) = 'OBJECT', false) THEN 'meta' END
  ], lambda v: v IS NOT NULL)"""

EVENT_VIOLATIONS_SQL = f"""
SELECT event_id, violations FROM (SELECT event_id, {_VIOLATIONS} AS violations FROM usage_events)
WHERE len(violations) > 0
"""

QUARANTINE_REASONS_SQL = f"""
SELECT reason, count(*) AS "rows" FROM (SELECT unnest({_VIOLATIONS}) AS reason FROM usage_events) GROUP BY reason
"""


def _billing_window_sql() -> str:
    return f"""
WITH m AS (SELECT * FROM ({BILLING_MESSAGES_SQL.replace('pulled_at', 'pulled_at, "timestamp"', 1)})),
     firsts AS (SELECT * FROM m WHERE {EPOCH_MS_SQL} BETWEEN 1790985600000 AND 1793577600000
                QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY pulled_at, page_id, position) = 1)
SELECT ts, 'cursor' AS source, session_id, 'self' AS "user", 'message' AS event, CAST(NULL AS VARCHAR) AS tool,
       CAST(NULL AS VARCHAR) AS project, CAST(NULL AS VARCHAR) AS task_id, model, tokens_in, tokens_out,
       cache_read, cache_write, cost_usd, ext_id,
       CAST(to_json(struct_pack(cursorEmail := cursor_email, kind := kind, isHeadless := is_headless)) AS VARCHAR)
         AS meta
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM usage_events x WHERE x.source = 'cursor' AND x.ext_id = f.ext_id)
"""


def _daily_sql() -> str:
    fields = DAILY_EVENT_FIELDS_SQL.replace("SELECT pull_id, position,", "SELECT pull_id, position, pulled_at,", 1)
    meta = ("struct_pack(email := email, \"day\" := \"day\", linesAdded := lines_added, "
            "linesDeleted := lines_deleted, acceptedLinesAdded := accepted_lines_added, "
            "acceptedLinesDeleted := accepted_lines_deleted, applies := applies, accepts := accepts, "
            "rejects := rejects, tabsShown := tabs_shown, tabsAccepted := tabs_accepted, "
            "chatRequests := chat_requests, agentRequests := agent_requests, composerRequests := composer_requests)")
    return f"""
WITH firsts AS (SELECT * FROM ({fields})
                QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY pulled_at, pull_id, position) = 1)
SELECT ts, 'cursor' AS source, session_id, 'self' AS "user", 'productivity' AS event,
       CAST(NULL AS VARCHAR) AS tool, CAST(NULL AS VARCHAR) AS project, CAST(NULL AS VARCHAR) AS task_id, model,
       CAST(0 AS BIGINT) AS tokens_in, CAST(0 AS BIGINT) AS tokens_out, CAST(0 AS BIGINT) AS cache_read,
       CAST(0 AS BIGINT) AS cache_write, CAST(NULL AS DECIMAL(18,8)) AS cost_usd, ext_id,
       CAST(to_json({meta}) AS VARCHAR) AS meta
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM usage_events x WHERE x.source = 'cursor' AND x.ext_id = f.ext_id)
"""


NEW_BILLING_EVENTS_30D_SQL = _billing_window_sql()
NEW_DAILY_EVENTS_SQL = _daily_sql()
