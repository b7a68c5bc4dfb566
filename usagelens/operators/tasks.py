"""Session tasks from hook payloads: candidates, per-session history, attribution.

A session's task changes under one rule: an explicit marker in a prompt
(`#task KEY`, `task: KEY`) always applies, while a hint from the repository
override file, the git branch or a key mentioned in a prompt applies only
while the session has no task yet.  The history is kept as validity ranges
`[valid_from, valid_to)` so any instant of a session maps to one task.

The windows here never see a whole session at once: rows are windowed per
(session, time bucket) and the neighbour from another bucket comes from a
per-bucket table with one row per bucket, so a session that sends a third of
all payloads is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.functions.tasks import DEFAULT_TASK_PATTERN, extract_explicit_task, extract_task_id, first_word, trim_unicode

# Width of the time buckets that bound a window task, in seconds.
TIMELINE_BUCKET_SECONDS = 86_400
ATTRIBUTION_BUCKET_SECONDS = 3_600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def read_hook_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct `seq`; a missing session id becomes 'unknown'."""
    return payloads.dropDuplicates(["seq"]).withColumn(
        "session_id", F.coalesce(F.col("session_id"), F.lit("unknown"))
    )


def payload_task_keys(payloads: DataFrame, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Per payload: the single task key named by its branch and by its prompt."""
    return payloads.select(
        "seq",
        extract_task_id(F.col("branch"), pattern).alias("branch_task"),
        extract_task_id(F.col("prompt"), pattern).alias("prompt_task"),
    )


def explicit_tasks(payloads: DataFrame) -> DataFrame:
    """Per prompt payload: the upper-cased key of its leftmost explicit marker."""
    return payloads.where(F.col("kind") == "prompt").select(
        "seq", extract_explicit_task(F.col("prompt")).alias("explicit_task")
    )


def _start_task(pattern: str) -> tuple[Column, Column]:
    text = trim_unicode(F.col("task_file"))
    file_key = extract_task_id(text, pattern)
    has_file = F.col("task_file").isNotNull()
    branch_key = extract_task_id(F.col("branch"), pattern)
    task = (
        F.when(has_file & file_key.isNotNull(), file_key)
        .when(has_file & (F.length(text) > 0), first_word(text))
        .otherwise(branch_key)
    )
    origin = (
        F.when(has_file & (file_key.isNotNull() | (F.length(text) > 0)), F.lit("file"))
        .when(branch_key.isNotNull(), F.lit("branch"))
    )
    return task, origin


def session_start_tasks(payloads: DataFrame, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Per session-start payload: the task it opens with, from the override file, else the branch."""
    task, origin = _start_task(pattern)
    return payloads.where(F.col("kind") == "session_start").select(
        "seq", F.coalesce(F.col("session_id"), F.lit("unknown")).alias("session_id"),
        task.alias("task_id"), origin.alias("origin"),
    )


def task_candidates(payloads: DataFrame, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Every non-null task hint of the start and prompt payloads, one per payload row.

    Columns: session_id ('unknown' when missing), seq, received_at, task_id,
    origin ('file', 'branch', 'explicit' or 'prompt').  A payload delivered
    twice gives two equal rows.
    """
    start_task, start_origin = _start_task(pattern)
    explicit = extract_explicit_task(F.col("prompt"))
    mentioned = extract_task_id(F.col("prompt"), pattern)
    is_start = F.col("kind") == "session_start"
    task = F.when(is_start, start_task).otherwise(F.coalesce(explicit, mentioned))
    origin = F.when(is_start, start_origin).otherwise(
        F.when(explicit.isNotNull(), F.lit("explicit")).when(mentioned.isNotNull(), F.lit("prompt"))
    )
    return (
        payloads.where(F.col("kind").isin("session_start", "prompt"))
        .select(
            F.coalesce(F.col("session_id"), F.lit("unknown")).alias("session_id"),
            "seq", "received_at", task.alias("task_id"), origin.alias("origin"),
        )
        .where(F.col("task_id").isNotNull())
    )


def task_timeline(payloads: DataFrame, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Each session's applied task changes with their validity range.

    `payloads` may hold a payload more than once (same seq, equal rows).
    Candidates are extracted first and deduplicated by seq afterwards, so
    only their narrow rows are shuffled, not the prompt text.  Applied rows
    are every explicit candidate plus the session's first candidate in
    (received_at, seq) order; `valid_to` is the next applied row's
    `valid_from`, NULL for the last.  `pattern` says what a task key looks like; explicit
    markers keep their own form.
    """
    cand = task_candidates(payloads, pattern).dropDuplicates(["seq"])
    first = cand.groupBy("session_id").agg(
        F.min(F.struct("received_at", "seq", "task_id", "origin")).alias("f")
    ).select("session_id", "f.received_at", "f.seq", "f.task_id", "f.origin")
    explicit = cand.where(F.col("origin") == "explicit").select(
        "session_id", "received_at", "seq", "task_id", "origin"
    )
    applied = explicit.unionByName(first).withColumn(
        "bucket", _bucket(F.col("received_at"), TIMELINE_BUCKET_SECONDS)
    )
    # The first candidate may be explicit too; both copies land in the same window partition.
    in_bucket = Window.partitionBy("session_id", "bucket").orderBy("received_at", "seq")
    applied = applied.withColumn("_prev_seq", F.lag("seq").over(in_bucket)).where(
        F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))
    ).drop("_prev_seq")

    bucket_first = applied.groupBy("session_id", "bucket").agg(
        F.min(F.struct("received_at", "seq")).alias("bf")
    )
    later_buckets = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    next_bucket = bucket_first.select(
        "session_id", "bucket",
        F.first(F.col("bf.received_at"), ignorenulls=True).over(later_buckets).alias("next_bucket_from"),
    )
    return (
        applied.join(next_bucket, ["session_id", "bucket"], "left")
        .select(
            "session_id", "task_id", "origin",
            F.col("received_at").alias("valid_from"),
            F.coalesce(F.lead("received_at").over(in_bucket), F.col("next_bucket_from")).alias("valid_to"),
            "seq",
        )
    )


def task_history(timeline: DataFrame) -> DataFrame:
    """Each applied task change with how long it stayed in force.

    `duration_s` is whole seconds from `valid_from` to `valid_to` (millisecond
    difference div 1000), NULL for a session's present task.
    """
    duration = F.when(
        F.col("valid_to").isNotNull(),
        F.floor((F.unix_millis("valid_to") - F.unix_millis("valid_from")) / 1000).cast("long"),
    )
    return timeline.select("session_id", "task_id", "origin", "valid_from", "valid_to", duration.alias("duration_s"), "seq")


def current_task(timeline: DataFrame) -> DataFrame:
    """Each session's present task: its open-ended timeline row."""
    return timeline.where(F.col("valid_to").isNull()).select(
        "session_id", "task_id", "origin", F.col("valid_from").alias("at")
    )


def active_task(timeline: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The most recently set present task, ties to the larger seq: one row, or one per `by` key.

    `by` names columns of `timeline` (a user, say) to find the active task of
    each.  Per key the choice is a grouped maximum, combined map-side.
    """
    present = timeline.where(F.col("valid_to").isNull())
    if not by:
        return present.orderBy(F.col("valid_from").desc(), F.col("seq").desc()).limit(1).select(
            "session_id", "task_id", "origin", F.col("valid_from").alias("at")
        )
    latest = F.max(F.struct("valid_from", "seq", "session_id", "task_id", "origin")).alias("_latest")
    return present.groupBy(*by).agg(latest).select(
        *by, "_latest.session_id", "_latest.task_id", "_latest.origin", F.col("_latest.valid_from").alias("at")
    )


def session_task_at(points: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of lookup: the task each (session_id, at) point's session had at that instant.

    `points` has distinct `session_id, at` pairs.  The result adds `task_id`,
    NULL when the session had no task yet.  Points and timeline rows are
    merged and windowed per (session, hour); the task in force at the start of
    each hour comes from a per-(session, hour) table.
    """
    marks = timeline.select(
        "session_id",
        F.col("valid_from").alias("at"),
        F.lit(0).alias("_kind"),
        "seq",
        F.struct(F.col("valid_from").alias("t"), F.col("seq").alias("s"), F.col("task_id").alias("task")).alias("_mark"),
    )
    asks = points.select(
        "session_id", "at", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("struct<t:timestamp,s:bigint,task:string>").alias("_mark"),
    )
    merged = marks.unionByName(asks).withColumn("bucket", _bucket(F.col("at"), ATTRIBUTION_BUCKET_SECONDS))

    bucket_last = merged.groupBy("session_id", "bucket").agg(F.max("_mark").alias("_last"))
    earlier_buckets = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select(
        "session_id", "bucket", F.max("_last").over(earlier_buckets).alias("_carry")
    )
    # At equal instants a change is in force for the point: changes sort first.
    upto = Window.partitionBy("session_id", "bucket").orderBy("at", "_kind", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        merged.join(carry, ["session_id", "bucket"], "left")
        .withColumn("_in_force", F.coalesce(F.max("_mark").over(upto), F.col("_carry")))
        .where(F.col("_kind") == 1)
        .select("session_id", "at", F.col("_in_force.task").alias("task_id"))
    )


def attribute_tasks(facts: DataFrame, timeline: DataFrame | None,
                    points_from: DataFrame | None = None,
                    pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Add `task_id` and `task_origin` to transcript line facts.

    A line collected by a hook gets the task its collecting session had at
    `collected_at`; otherwise, or when that session had no task, the task
    named by the line's own branch.  The lookup runs over distinct
    (session, collected_at) pairs, which are far fewer than lines when a
    hook collects many lines at once, and joins back on both keys.  The pairs
    come from `points_from` when given (any frame with the two hook columns,
    such as the staged fields the facts were built from), so the lookup does
    not recompute the facts.
    """
    branch_task = extract_task_id(F.col("git_branch"), pattern)
    if timeline is None or "hook_session_id" not in facts.columns:
        return facts.withColumn("task_id", branch_task).withColumn(
            "task_origin", F.when(branch_task.isNotNull(), F.lit("branch"))
        )
    hooked = F.col("hook_session_id").isNotNull() & F.col("collected_at").isNotNull()
    points = (
        (points_from if points_from is not None else facts).where(hooked)
        .select(F.col("hook_session_id").alias("session_id"), F.col("collected_at").alias("at"))
        .distinct()
    )
    found = session_task_at(points, timeline).select(
        F.col("session_id").alias("hook_session_id"),
        F.col("at").alias("collected_at"),
        F.col("task_id").alias("_session_task"),
    )
    # Lines no hook collected have NULL keys, which would all hash to one partition; they get a
    # key of their own instead, which matches no session.
    spread_key = F.when(hooked, F.col("hook_session_id")).otherwise(
        F.concat(F.lit("\u0000unhooked:"), F.col("transcript_id"), F.lit(":"), F.col("line_no").cast("string"))
    )
    joined = facts.withColumn("_join_session", spread_key).join(
        found.withColumnRenamed("hook_session_id", "_join_session"),
        ["_join_session", "collected_at"], "left",
    ).drop("_join_session")
    return joined.withColumn(
        "task_origin",
        F.when(F.col("_session_task").isNotNull(), F.lit("session")).when(branch_task.isNotNull(), F.lit("branch")),
    ).withColumn("task_id", F.coalesce(F.col("_session_task"), branch_task)).drop("_session_task")
