"""Editor feeds: landed billing pages, daily productivity pulls and end-of-turn payloads.

Each landed page or pull holds an array of rows; `posexplode` flattens it in
place, so no operator here shuffles.  Deduplication across overlapping pulls
happens when events are appended (see `usagelens.operators.events`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.functions.tasks import DEFAULT_TASK_PATTERN, extract_task_id
from usagelens.functions.time import epoch_millis, epoch_millis_to_ts, iso_instant
from usagelens.operators.filters import as_instant
from usagelens.operators.users import SELF, known_user
from usagelens.schema import COST_TYPE, DAILY_COUNTER_FIELDS

# Daily counters: feed field, column name, and key in the stored event's meta.
DAILY_COUNTERS = (
    ("totalLinesAdded", "lines_added", "linesAdded"),
    ("totalLinesDeleted", "lines_deleted", "linesDeleted"),
    ("acceptedLinesAdded", "accepted_lines_added", "acceptedLinesAdded"),
    ("acceptedLinesDeleted", "accepted_lines_deleted", "acceptedLinesDeleted"),
    ("totalApplies", "applies", "applies"),
    ("totalAccepts", "accepts", "accepts"),
    ("totalRejects", "rejects", "rejects"),
    ("totalTabsShown", "tabs_shown", "tabsShown"),
    ("totalTabsAccepted", "tabs_accepted", "tabsAccepted"),
    ("chatRequests", "chat_requests", "chatRequests"),
    ("agentRequests", "agent_requests", "agentRequests"),
    ("composerRequests", "composer_requests", "composerRequests"),
)
assert tuple(c[0] for c in DAILY_COUNTERS) == DAILY_COUNTER_FIELDS

_SNAKE = {
    "userId": "user_id", "email": "email", "day": "day", "date": "date", "mostUsedModel": "most_used_model",
    "totalLinesAdded": "total_lines_added", "totalLinesDeleted": "total_lines_deleted",
    "acceptedLinesAdded": "accepted_lines_added", "acceptedLinesDeleted": "accepted_lines_deleted",
    "totalApplies": "total_applies", "totalAccepts": "total_accepts", "totalRejects": "total_rejects",
    "totalTabsShown": "total_tabs_shown", "totalTabsAccepted": "total_tabs_accepted",
    "chatRequests": "chat_requests", "agentRequests": "agent_requests", "composerRequests": "composer_requests",
}

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _undefined(c: Column) -> Column:
    """A key part as a JavaScript template writes it: NULL becomes 'undefined'."""
    return F.coalesce(c, F.lit("undefined"))


def _user(email: str, real_users: bool) -> Column:
    return (known_user(email) if real_users else F.lit(SELF)).alias("user")


# --- billing usage -----------------------------------------------------------


def read_usage_pages(pages: DataFrame) -> DataFrame:
    """One row per element of `usageEvents`, with its page and zero-based position."""
    return pages.select(
        "page_id", "pull_id", "pulled_at", "page", "start_ms", "end_ms", "owner_email",
        F.posexplode("usageEvents").alias("position", "e"),
    ).select(
        "page_id", "pull_id", "pulled_at", "page", "start_ms", "end_ms", "owner_email", "position",
        F.col("e.timestamp").alias("timestamp"),
        F.col("e.conversationId").alias("conversation_id"),
        F.col("e.model").alias("model"),
        F.col("e.userEmail").alias("user_email"),
        F.col("e.chargedCents").alias("charged_cents"),
        F.col("e.kind").alias("kind"),
        F.col("e.isHeadless").alias("is_headless"),
        F.col("e.tokenUsage.inputTokens").alias("input_tokens"),
        F.col("e.tokenUsage.outputTokens").alias("output_tokens"),
        F.col("e.tokenUsage.cacheReadTokens").alias("cache_read_tokens"),
        F.col("e.tokenUsage.cacheWriteTokens").alias("cache_write_tokens"),
    )


def plain_decimal(d: Column) -> Column:
    """A decimal as plain text without trailing zeros or a trailing point (12.500000 -> 12.5)."""
    text = d.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(F.instr(text, ".") > 0, trimmed).otherwise(text)


def usage_fingerprint(rows: DataFrame) -> Column:
    """'cursor:' + 24 hex digits of SHA-1 over timestamp|conversation|model|email|cents."""
    parts = [
        F.coalesce(F.col("timestamp"), F.lit("")),
        F.coalesce(F.col("conversation_id"), F.lit("")),
        F.coalesce(F.col("model"), F.lit("")),
        F.coalesce(F.col("user_email"), F.lit("")),
        F.coalesce(plain_decimal(F.col("charged_cents")), F.lit("")),
    ]
    digest = F.sha1(F.concat_ws("|", *parts).cast("binary"))
    return F.concat(F.lit("cursor:"), F.substring(digest, 1, 24))


def filter_usage_rows(rows: DataFrame, start: dt.datetime | str | Column | None = None,
                      end: dt.datetime | str | Column | None = None, owner: str | Column | None = None) -> DataFrame:
    """Rows whose epoch-ms timestamp lies in [start, end]; with `owner`, drop other non-empty e-mails.

    `start` and `end` are instants, or columns of epoch milliseconds such as
    a page's own requested range.  `owner` is a literal
    e-mail or a column; a NULL owner means no owner filter for that row.
    Adds `timestamp_ms`.  Rows with an unparsable timestamp are dropped.
    """
    out = rows.withColumn("timestamp_ms", epoch_millis("timestamp")).where(F.col("timestamp_ms").isNotNull())
    out = out.where(F.col("timestamp_ms") >= _bound_ms(start)) if start is not None else out
    out = out.where(F.col("timestamp_ms") <= _bound_ms(end)) if end is not None else out
    if owner is not None:
        own = F.lit(owner) if isinstance(owner, str) else owner
        email = F.col("user_email")
        out = out.where(own.isNull() | email.isNull() | (email == F.lit("")) | (email == own))
    return out


def _bound_ms(bound) -> Column:
    if isinstance(bound, Column):
        return bound
    return F.lit(int(as_instant(bound).timestamp() * 1000))


def usage_messages(rows: DataFrame) -> DataFrame:
    """Flattened billing rows as message fields, keyed by `usage_fingerprint`."""
    return rows.select(
        "page_id", "position",
        usage_fingerprint(rows).alias("ext_id"),
        epoch_millis_to_ts(F.col("timestamp")).alias("ts"),
        F.coalesce(F.col("conversation_id"), F.lit("unknown")).alias("session_id"),
        "model",
        F.coalesce(F.col("input_tokens"), F.lit(0).cast("long")).alias("tokens_in"),
        F.coalesce(F.col("output_tokens"), F.lit(0).cast("long")).alias("tokens_out"),
        F.coalesce(F.col("cache_read_tokens"), F.lit(0).cast("long")).alias("cache_read"),
        F.coalesce(F.col("cache_write_tokens"), F.lit(0).cast("long")).alias("cache_write"),
        (F.col("charged_cents") / F.lit(100)).cast(COST_TYPE).alias("cost_usd"),
        F.col("user_email").alias("cursor_email"),
        "kind",
        "is_headless",
        "pulled_at",
        "conversation_id",
    )


def usage_message_events(messages: DataFrame, real_users: bool = False) -> DataFrame:
    """Billing messages in the stored event shape, with their arrival order in `_order`.

    `real_users` names the billed person instead of 'self'.
    """
    meta = F.to_json(
        F.struct(
            F.col("cursor_email").alias("cursorEmail"),
            F.col("kind").alias("kind"),
            F.col("is_headless").alias("isHeadless"),
        ),
        _KEEP_NULLS,
    )
    return messages.select(
        "ts", F.lit("cursor").alias("source"), "session_id", _user("cursor_email", real_users),
        F.lit("message").alias("event"), F.lit(None).cast("string").alias("tool"),
        F.lit(None).cast("string").alias("project"), F.lit(None).cast("string").alias("task_id"), "model",
        "tokens_in", "tokens_out", "cache_read", "cache_write", "cost_usd", "ext_id", meta.alias("meta"),
        F.struct("pulled_at", F.col("page_id").alias("id"), "position").alias("_order"),
    )


# --- daily productivity ------------------------------------------------------


def read_daily_pages(pulls: DataFrame) -> DataFrame:
    """One row per element of `data`, fields under snake_case names."""
    return pulls.select(
        "pull_id", "pulled_at", "start_ms", "end_ms", F.posexplode("data").alias("position", "d")
    ).select(
        "pull_id", "pulled_at", "start_ms", "end_ms", "position",
        *[F.col(f"d.{k}").alias(v) for k, v in _SNAKE.items()],
    )


def _daily_ts() -> Column:
    date = F.col("date")
    from_date = F.when(date.rlike(r"^[0-9]+$"), epoch_millis_to_ts(date)).otherwise(iso_instant(date))
    from_day = F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd"))
    return F.coalesce(from_date, from_day)


def productivity_events(rows: DataFrame, missing: int | None = 0) -> DataFrame:
    """Flattened daily rows as productivity fields keyed by user and day; `missing` stands for counters without a value."""
    return rows.select(
        "pull_id", "position",
        F.concat(F.lit("cursor-daily:"), _undefined(F.col("user_id")), F.lit(":"), _undefined(F.col("day"))).alias(
            "ext_id"
        ),
        F.concat(F.lit("daily:"), _undefined(F.col("day"))).alias("session_id"),
        _daily_ts().alias("ts"),
        F.col("most_used_model").alias("model"),
        "email", "day",
        *[
            F.coalesce(F.col(_SNAKE[field]), F.lit(missing).cast("long")).alias(name)
            for field, name, _ in DAILY_COUNTERS
        ],
        "pulled_at",
    )


def final_productivity(rows: DataFrame) -> DataFrame:
    """One row per user and day with its final totals, from the flattened daily rows of all pulls.

    Each field keeps the last value that arrived, so a later pull that lacks one erases
    nothing.  `first_lines_added` is the total of the day's first pull.
    """
    order = F.struct("pulled_at", "pull_id", "position")
    last = ["session_id", "ts", "day", "pulled_at", "pull_id", "position"]
    counters = [name for _, name, _ in DAILY_COUNTERS]

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), order))

    zero = F.lit(0).cast("long")
    return (
        productivity_events(rows, missing=None)
        .groupBy("ext_id")
        .agg(
            F.max_by(F.struct(*last), order).alias("last"),
            latest("model").alias("model"),
            latest("email").alias("email"),
            *[F.coalesce(latest(name), zero).alias(name) for name in counters],
            F.min_by(F.coalesce("lines_added", zero), order).alias("first_lines_added"),
        )
        .select(
            "ext_id", "last.session_id", "last.ts", "model", "email", "last.day", *counters, "first_lines_added",
            "last.pulled_at", "last.pull_id", "last.position",
        )
    )


def productivity_stored_events(prod: DataFrame, real_users: bool = False) -> DataFrame:
    """Productivity rows in the stored event shape, with their arrival order in `_order`.

    `real_users` names the measured person instead of 'self'.
    """
    meta = F.to_json(
        F.struct(
            F.col("email").alias("email"), F.col("day").alias("day"),
            *[F.col(name).alias(key) for _, name, key in DAILY_COUNTERS],
        ),
        _KEEP_NULLS,
    )
    zero = F.lit(0).cast("long")
    return prod.select(
        "ts", F.lit("cursor").alias("source"), "session_id", _user("email", real_users),
        F.lit("productivity").alias("event"), F.lit(None).cast("string").alias("tool"),
        F.lit(None).cast("string").alias("project"), F.lit(None).cast("string").alias("task_id"), "model",
        zero.alias("tokens_in"), zero.alias("tokens_out"), zero.alias("cache_read"), zero.alias("cache_write"),
        F.lit(None).cast(COST_TYPE).alias("cost_usd"), "ext_id", meta.alias("meta"),
        F.struct("pulled_at", F.col("pull_id").alias("id"), "position").alias("_order"),
    )


# --- end-of-turn payloads ----------------------------------------------------


def stop_events(payloads: DataFrame, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Per distinct stop payload: a zero-token stop event's fields."""
    root = F.get(F.col("workspace_roots"), 0)
    has_root = root.isNotNull()
    ext_id = F.concat(
        F.lit("cursor-turn:"),
        F.coalesce(
            F.col("generation_id"),
            F.concat(_undefined(F.col("conversation_id")), F.lit(":"), F.unix_millis("received_at").cast("string")),
        ),
    )
    return payloads.where(F.col("kind") == "stop").select(
        "seq",
        F.col("received_at").alias("ts"),
        F.coalesce(F.col("conversation_id"), F.lit("unknown")).alias("session_id"),
        ext_id.alias("ext_id"),
        F.when(has_root, F.substring_index(root, "/", -1)).alias("project"),
        F.when(has_root, extract_task_id(F.col("branch"), pattern)).alias("task_id"),
        "model", "status", "generation_id",
        "received_at", "conversation_id", "user_email",
    )


def stop_stored_events(stops: DataFrame, real_users: bool = False) -> DataFrame:
    """Stop rows in the stored event shape, with their arrival order in `_order`.

    `real_users` names the person at the editor instead of 'self'.
    """
    meta = F.to_json(
        F.struct(F.col("status").alias("status"), F.col("generation_id").alias("generationId")), _KEEP_NULLS
    )
    zero = F.lit(0).cast("long")
    return stops.select(
        "ts", F.lit("cursor").alias("source"), "session_id", _user("user_email", real_users),
        F.lit("stop").alias("event"), F.lit(None).cast("string").alias("tool"), "project", "task_id", "model",
        zero.alias("tokens_in"), zero.alias("tokens_out"), zero.alias("cache_read"), zero.alias("cache_write"),
        F.lit(None).cast(COST_TYPE).alias("cost_usd"), "ext_id", meta.alias("meta"),
        F.struct(F.col("received_at").alias("pulled_at"), F.col("seq").alias("id"),
                 F.lit(0).alias("position")).alias("_order"),
    )


# --- billed usage by task ----------------------------------------------------

#: How long after billed usage the turn that caused it may end.
TURN_MINUTES = 30


def _turn_keys(rows: DataFrame, *columns) -> DataFrame:
    """`rows` once per non-empty conversation (rank 0) and user (rank 1) they name."""
    keys = F.array(F.struct(F.lit(0).alias("rank"), F.col("conversation_id").alias("key")),
                   F.struct(F.lit(1).alias("rank"), F.col("user_key").alias("key")))
    return rows.select(*columns, F.inline(F.filter(keys, lambda k: F.length(k["key"]) > 0)))


def usage_turns(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """The end of turn that covers each billed message: `ext_id` and `turn` (`rank`, `ts`, `seq`, `task_id`).

    A turn covers what was billed up to `TURN_MINUTES` before its end in the same
    conversation, or else by the same user; the earliest such end counts, then the
    smallest `seq`.  Messages without a covering turn have no row.

    Messages and turn ends meet per key and half hour, each end also in the half hour
    before its own, so that no task sees more of a busy user than one hour.
    """
    width = TURN_MINUTES * 60
    span = F.floor(F.unix_seconds("ts") / width)
    billed = _turn_keys(
        messages.where(F.col("ts").isNotNull()).withColumn("user_key", F.col("cursor_email")),
        "ext_id", "ts", span.alias("span"), F.lit(None).cast("struct<ts: timestamp, seq: bigint, task_id: string>").alias("end"),
    )
    ends = _turn_keys(
        stops.withColumn("user_key", F.col("user_email")),
        F.lit(None).cast("string").alias("ext_id"), "ts",
        F.explode(F.array(span, span - 1)).alias("span"), F.struct("ts", "seq", "task_id").alias("end"),
    )
    # Backwards in time, ends before messages of the same instant: the last end seen is the next to come.
    backwards = Window.partitionBy("rank", "key", "span").orderBy(
        F.col("ts").desc(), F.col("ext_id").isNotNull(), F.col("end.seq").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = billed.unionByName(ends).withColumn("next", F.last("end", ignorenulls=True).over(backwards))
    covered = met.where(
        F.col("ext_id").isNotNull() & (F.col("next.ts") <= F.col("ts") + F.expr(f"INTERVAL {TURN_MINUTES} MINUTES"))
    )
    return covered.groupBy("ext_id").agg(F.min(F.struct("rank", "next.ts", "next.seq", "next.task_id")).alias("turn"))


def editor_task_cost(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """Billed messages, tokens and cost per task of the turn that covers them; `uncovered` messages have no task.

    `messages` are distinct `usage_messages`, `stops` are `stop_events`.
    """
    tokens = F.col("tokens_in") + F.col("tokens_out") + F.col("cache_read") + F.col("cache_write")
    cost = F.sum(F.coalesce("cost_usd", F.lit(0).cast(COST_TYPE)))
    return (
        messages.join(usage_turns(messages, stops), "ext_id", "left")
        .groupBy(F.col("turn.task_id").alias("task_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("turn").isNull()).alias("uncovered"),
            F.sum(tokens).alias("tokens"),
            F.round(cost, 4).cast("decimal(28,4)").alias("cost_usd"),
        )
    )
