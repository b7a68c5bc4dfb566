"""Transcript jobs over a folder of landed tables.

Each job reads `transcript_lines.parquet` (and `hook_payloads.parquet` where
tasks are attributed) from the folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.tasks import DEFAULT_TASK_PATTERN
from usagelens.operators import tasks as TK
from usagelens.operators import transcripts as TR
from usagelens.operators import turns as TU
from usagelens.operators.users import with_session_user
from usagelens.session import configure, stage
from usagelens.sources.tables import read_hook_table, read_session_user_table, read_transcript_lines, table_path
from usagelens.sources.transcripts import read_transcripts
from usagelens.schema import EVENT_COLUMNS


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_transcript_lines(spark, table_path(tables_dir, "transcript_lines"))


def landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hook payloads as landed, copies included."""
    configure(spark)
    return read_hook_table(spark, table_path(tables_dir, "hook_payloads"))


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hook payloads with 'unknown' for a missing session."""
    return TK.read_hook_payloads(landed_payloads(spark, tables_dir))


def session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign-in log: who ran which session."""
    return read_session_user_table(spark, table_path(tables_dir, "session_users"))


def timeline(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Every session's task history, from the landed payloads."""
    return TK.task_timeline(landed_payloads(spark, tables_dir), pattern)


def staged_fields(spark: SparkSession, tables_dir: str, with_hooks: bool = True) -> DataFrame:
    """The narrow parsed fields of every landed line, written once as a staged table.

    Without `with_hooks` the collecting session is dropped, as a backfill
    treats every line.
    """
    raw = lines(spark, tables_dir)
    if not with_hooks:
        raw = raw.drop("hook_session_id", "collected_at")
    return stage(spark, TR.event_fields(raw), "line_fields")


def facts(spark: SparkSession, tables_dir: str, with_hooks: bool = True) -> DataFrame:
    """Line facts of every landed line, with latency."""
    return TR.line_facts(staged_fields(spark, tables_dir, with_hooks))


def attributed_facts(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TASK_PATTERN) -> DataFrame:
    """Line facts with each line's task as its collecting session had it, else its branch's."""
    fields = staged_fields(spark, tables_dir)
    history = timeline(spark, tables_dir, pattern)
    return TK.attribute_tasks(TR.line_facts(fields), history, points_from=fields, pattern=pattern)


def read_transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records of every distinct landed line; blank and malformed lines skipped."""
    return read_transcripts(lines(spark, tables_dir))


def turn_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milliseconds since the previous timestamped line of the same file."""
    return TR.turn_latency(facts(spark, tables_dir, with_hooks=False))


def transcript_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per assistant line carrying usage."""
    return TR.transcript_messages(facts(spark, tables_dir, with_hooks=False))


def transcript_tool_uses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tool_use per tool block of message lines."""
    return TR.transcript_tool_uses(facts(spark, tables_dir, with_hooks=False))


def transcript_tool_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error per failed tool result of user lines."""
    return TR.transcript_tool_errors(facts(spark, tables_dir, with_hooks=False))


def attributed_events(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TASK_PATTERN,
                      real_users: bool = False) -> DataFrame:
    """Transcript events with session-task attribution, arrival order kept in `_order`.

    `real_users` names the person who ran the session instead of 'self'.
    """
    found = attributed_facts(spark, tables_dir, pattern)
    if real_users:
        found = with_session_user(found, session_users(spark, tables_dir), "transcript_id")
    return TR.transcript_events(found)


def transcript_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole transcript normaliser with session-task attribution."""
    return attributed_events(spark, tables_dir).select(*EVENT_COLUMNS)


def repeated_usage_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens counted more than once because a message is spread over several lines, per model."""
    return TR.repeated_usage(TR.line_fields(lines(spark, tables_dir)))


def tool_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tool's calls fail and how long they take, by matching calls with their results."""
    return TU.tool_reliability(stage(spark, TU.tool_calls(lines(spark, tables_dir)), "tool_calls"))


def usage_per_prompt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages, tool uses, errors and tokens that each prompt caused."""
    parts = stage(spark, TU.turn_parts(TR.line_fields(lines(spark, tables_dir))), "turn_parts")
    return TU.usage_per_prompt(parts)


def attribute_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's task: its collecting session's task at collection time, else its branch's."""
    return attributed_facts(spark, tables_dir).select(
        "transcript_id", "line_no", "task_id", F.col("task_origin").alias("origin")
    )
