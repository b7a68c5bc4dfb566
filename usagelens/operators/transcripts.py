"""Transcript normaliser: landed lines to message, tool_use and error events.

Lines are parsed where they are read, so the raw text (prompts, pasted logs,
tool output) is never shuffled.  The narrow parsed fields are shuffled once,
by transcript and by a chunk of 4,096 line numbers, so that one very long
transcript (a CI agent, say) is spread over many tasks.  Inside a chunk a
window finds each line's previous timestamp; the carry from earlier chunks
comes from a per-chunk table that is tiny next to the lines.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.functions.json import parse_json_text
from usagelens.functions.tasks import extract_task_id
from usagelens.functions.time import iso_instant
from usagelens.operators.users import SELF

# Line numbers per chunk, as a power of two; bounds the rows one window task sees.
CHUNK_BITS = 12

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def _get(path: str, typ: str = "string") -> Column:
    return F.try_variant_get(F.col("record"), path, typ)


def _text(path: str) -> Column:
    """The value at `path` if it is text; numbers and other values give NULL."""
    return F.when(F.schema_of_variant(_get(path, "variant")) == "STRING", _get(path))


def chunked(fields: DataFrame) -> DataFrame:
    """Distinct lines, co-partitioned by (transcript_id, chunk) for the windows below.

    Copies of a re-landed line have equal fields, so any one of them is kept: in line
    order, a copy follows its own line number.  The windows below need the same order,
    so the rows are sorted once.
    """
    with_chunk = fields.withColumn("chunk", F.shiftright("line_no", CHUNK_BITS))
    in_order = Window.partitionBy("transcript_id", "chunk").orderBy("line_no")
    before = F.lag(F.struct("line_no")).over(in_order)
    placed = with_chunk.repartition("transcript_id", "chunk").withColumn("_before", before)
    return placed.where(~F.col("_before").eqNullSafe(F.struct("line_no"))).drop("_before")


def parse_objects(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines whose text parses as a JSON object, as `record`, with the `keep` columns.

    The record comes out of an array, since Spark would parse a plain column once for
    the filter on it and once more for its value.
    """
    return lines.where(F.col("line").rlike(_JSON_OBJECT_START)).select(
        *keep, F.explode(F.array(parse_json_text("line"))).alias("record")
    ).where(F.col("record").isNotNull())


def timestamp_text() -> Column:
    """A parsed line's `timestamp` if it is text; lines with non-empty text move the latency clock."""
    return _text("$.timestamp")


def line_facts(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per distinct line that parses as a JSON object, with its event fields.

    Input: raw lines (`transcript_id`, `line_no`, `line`, and optionally
    `hook_session_id` and `collected_at`) or their `line_fields`.  The result
    carries the turn latency (milliseconds since the previous timestamped line
    of any kind in the same file, floored at 0) and every field the event
    builders need, but not the raw text.  Lines are parsed where they are
    read and only the narrow fields are shuffled.  The latency carry reads
    the fields twice, so callers with large inputs pass staged fields (see
    `usagelens.session.stage`) rather than raw lines.

    When earlier lines were read before, `known` holds their `last_marks`.
    """
    fields = lines if "ts_text" in lines.columns else line_fields(lines)
    return _with_latency(chunked(fields), known)


def line_fields(lines: DataFrame) -> DataFrame:
    """Event fields of every line that parses as a JSON object, without latency or deduplication.

    The row-local half of `line_facts`, for callers that stage it.
    """
    keep = [c for c in ("hook_session_id", "collected_at") if c in lines.columns]
    parsed = parse_objects(lines, ["transcript_id", "line_no", *keep])
    return _event_fields(parsed, keep)


def event_fields(lines: DataFrame) -> DataFrame:
    """The `line_fields` that events are built from, for callers that stage them."""
    return line_fields(lines).drop("message_id", "content_is_text")


def _mark() -> Column:
    """Line number and time of a line that moves the latency clock; NULL for others."""
    return F.when(F.length("ts_text") > 0, F.struct(F.col("line_no").alias("line_no"), F.col("ts").alias("ts")))


def last_marks(fields: DataFrame) -> DataFrame:
    """Per transcript, the last line number (`last_line_no`) and the last timestamped line (`mark`)."""
    return fields.groupBy("transcript_id").agg(F.max("line_no").alias("last_line_no"), F.max(_mark()).alias("mark"))


def _latency(ts: Column, prev_ts: Column) -> Column:
    return F.when(
        ts.isNotNull() & prev_ts.isNotNull(), F.greatest(F.lit(0), F.unix_millis(ts) - F.unix_millis(prev_ts))
    )


def _event_fields(parsed: DataFrame, keep: list[str]) -> DataFrame:
    # Columns of their own, so that each is taken out of the record once.
    parsed = parsed.withColumns({"ts_text": timestamp_text(), "content": _get("$.message.content", "array<variant>")})
    is_array = F.col("content").isNotNull()

    def is_error(block: Column) -> Column:
        return F.to_json(F.try_variant_get(block, "$.is_error", "variant")) == F.lit("true")

    return parsed.select(
        "transcript_id", "line_no", *keep,
        "ts_text",
        iso_instant(F.col("ts_text")).alias("ts"),
        _get("$.uuid").alias("uuid"),
        _get("$.sessionId").alias("session_id_raw"),
        _get("$.cwd").alias("cwd"),
        _get("$.gitBranch").alias("git_branch"),
        _text("$.message.id").alias("message_id"),
        _get("$.message.role").alias("role"),
        _get("$.message.model").alias("model"),
        _get("$.message.stop_reason").alias("stop_reason"),
        F.startswith(
            F.schema_of_variant(_get("$.message.usage", "variant")), F.lit("OBJECT")
        ).alias("has_usage"),
        _get("$.message.usage.input_tokens", "bigint").alias("u_in"),
        _get("$.message.usage.output_tokens", "bigint").alias("u_out"),
        _get("$.message.usage.cache_read_input_tokens", "bigint").alias("u_cache_read"),
        _get("$.message.usage.cache_creation_input_tokens", "bigint").alias("u_cache_write"),
        _get("$.message.usage.service_tier").alias("service_tier"),
        _get("$.message.usage.server_tool_use.web_search_requests", "bigint").alias("u_web_search"),
        _get("$.message.usage.server_tool_use.web_fetch_requests", "bigint").alias("u_web_fetch"),
        is_array.alias("content_is_array"),
        F.when(is_array, F.lit(False)).otherwise(_text("$.message.content").isNotNull()).alias("content_is_text"),
        F.transform(
            F.coalesce("content", F.array().cast("array<variant>")),
            lambda b: F.struct(
                F.try_variant_get(b, "$.type", "string").alias("type"),
                F.try_variant_get(b, "$.name", "string").alias("name"),
                is_error(b).alias("is_error"),
                # Only failed results are reported with their call.
                F.when(is_error(b), F.try_variant_get(b, "$.tool_use_id", "string")).alias("tool_use_id"),
            ),
        ).alias("blocks"),
    )


def carry_forward(rows: DataFrame, mark: Column, name: str, known: DataFrame | None = None) -> DataFrame:
    """`rows` (from `chunked`) with `name`: the last non-null `mark` on an earlier line of the transcript.

    `known` gives marks (`transcript_id`, `mark`) from before all of these lines.
    """
    chunk_last = rows.groupBy("transcript_id", "chunk").agg(F.max(mark).alias("chunk_mark"))
    if known is not None:
        before = F.lit(-1).cast(rows.schema["chunk"].dataType)
        chunk_last = chunk_last.unionByName(known.select("transcript_id", before.alias("chunk"), F.col("mark").alias("chunk_mark")))
    earlier_chunks = Window.partitionBy("transcript_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = chunk_last.select(
        "transcript_id", "chunk",
        F.last("chunk_mark", ignorenulls=True).over(earlier_chunks).alias("carry"),
    )

    earlier_lines = Window.partitionBy("transcript_id", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last = F.coalesce(F.last(mark, ignorenulls=True).over(earlier_lines), F.col("carry"))
    return rows.join(carry, ["transcript_id", "chunk"], "left").withColumn(name, last).drop("carry")


def _with_latency(facts: DataFrame, known: DataFrame | None = None) -> DataFrame:
    carried = carry_forward(facts, _mark(), "prev", known)
    return carried.withColumn("latency_ms", _latency(F.col("ts"), F.col("prev.ts"))).drop("prev")


def _project(cwd: Column) -> Column:
    """Last segment of a path, ignoring trailing slashes; NULL for an empty path."""
    return F.when(F.length(cwd) > 0, F.regexp_extract(cwd, r"([^/]*)/*$", 1))


def is_message() -> Column:
    """Whether a line of `line_fields` is an assistant message with usage."""
    return (F.col("role") == "assistant") & F.col("has_usage")


def _tool_blocks() -> Column:
    """Tool blocks of an array content; NULL when the content is not an array."""
    return F.when(
        F.col("content_is_array"), F.filter(F.col("blocks"), lambda b: b["type"] == "tool_use")
    )


def turn_latency(facts: DataFrame) -> DataFrame:
    """Per line: `transcript_id, line_no, ts, latency_ms`."""
    return facts.select("transcript_id", "line_no", "ts", "latency_ms")


def transcript_messages(facts: DataFrame) -> DataFrame:
    """One message row per assistant line that carries a usage object (even empty)."""
    tools = _tool_blocks()
    return facts.where(is_message()).select(
        "transcript_id", "line_no", "ts",
        F.coalesce(F.col("session_id_raw"), F.lit("unknown")).alias("session_id"),
        F.col("uuid").alias("ext_id"),
        "model",
        _project(F.col("cwd")).alias("project"),
        extract_task_id(F.col("git_branch")).alias("task_id"),
        F.coalesce("u_in", F.lit(0)).alias("tokens_in"),
        F.coalesce("u_out", F.lit(0)).alias("tokens_out"),
        F.coalesce("u_cache_read", F.lit(0)).alias("cache_read"),
        F.coalesce("u_cache_write", F.lit(0)).alias("cache_write"),
        "latency_ms",
        F.coalesce(F.size(tools), F.lit(0)).alias("n_tools"),
        F.coalesce(F.transform(tools, lambda b: b["name"]), F.array().cast("array<string>")).alias(
            "tools"
        ),
        F.coalesce("u_web_search", F.lit(0)).alias("web_search"),
        F.coalesce("u_web_fetch", F.lit(0)).alias("web_fetch"),
        "stop_reason",
        "service_tier",
        "git_branch",
    )


def transcript_tool_uses(facts: DataFrame) -> DataFrame:
    """One tool_use row per tool block of every line that yields a message."""
    return facts.where(is_message()).select(
        "transcript_id", "line_no", "ts", "model", "uuid", "session_id_raw", "cwd", "git_branch",
        F.posexplode(_tool_blocks()).alias("tool_index", "block"),
    ).select(
        "transcript_id", "line_no", "tool_index",
        F.concat(F.coalesce("uuid", F.lit("undefined")), F.lit(":t"), F.col("tool_index").cast("string")).alias(
            "ext_id"
        ),
        F.col("block.name").alias("tool"),
        "ts",
        F.coalesce(F.col("session_id_raw"), F.lit("unknown")).alias("session_id"),
        "model",
        _project(F.col("cwd")).alias("project"),
        extract_task_id(F.col("git_branch")).alias("task_id"),
    )


def transcript_tool_errors(facts: DataFrame) -> DataFrame:
    """One error row per tool_result block with `is_error` the JSON boolean true."""
    return facts.where((F.col("role") == "user") & F.col("content_is_array")).select(
        "transcript_id", "line_no", "ts", "uuid", "session_id_raw", "cwd", "git_branch",
        F.posexplode("blocks").alias("block_index", "block"),
    ).where((F.col("block.type") == "tool_result") & F.col("block.is_error")).select(
        "transcript_id", "line_no", "block_index",
        F.concat(F.coalesce("uuid", F.lit("undefined")), F.lit(":e"), F.col("block_index").cast("string")).alias(
            "ext_id"
        ),
        F.col("block.tool_use_id").alias("tool_use_id"),
        "ts",
        F.coalesce(F.col("session_id_raw"), F.lit("unknown")).alias("session_id"),
        _project(F.col("cwd")).alias("project"),
        extract_task_id(F.col("git_branch")).alias("task_id"),
    )


def repeated_usage(fields: DataFrame) -> DataFrame:
    """Per model: tokens of all message lines against tokens with each message counted once.

    `fields` are `line_fields`.  An assistant message may be written over several lines,
    each with the usage so far; lines of one model with the same `message_id` are one
    message, whose counters are the largest among its lines.  Lines without an id are
    messages of their own.  `excess` is what counting every line adds.
    """
    counters = {"tokens_in": "u_in", "tokens_out": "u_out", "cache_read": "u_cache_read", "cache_write": "u_cache_write"}
    lines = fields.where(is_message()).select(
        "transcript_id", "line_no", "model", "message_id",
        *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counters.items()],
    ).dropDuplicates(["transcript_id", "line_no"])
    alone = F.when(F.col("message_id").isNull(), F.struct("transcript_id", "line_no"))
    total = reduce(add, [F.col(name) for name in counters])
    once = reduce(add, [F.max(name) for name in counters])
    messages = lines.groupBy("model", "message_id", alone.alias("alone")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(total).alias("counted"), once.alias("once")
    )
    return messages.groupBy("model").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("counted").alias("tokens_counted"),
        F.sum("once").alias("tokens_once"),
        (F.sum("counted") - F.sum("once")).alias("excess"),
    )


_MESSAGE_META_OPTIONS = {"ignoreNullFields": "false"}


def transcript_events(facts: DataFrame) -> DataFrame:
    """The bag union of message, tool_use and error events of every line.

    When `facts` carries a `task_id` column (see
    `usagelens.operators.tasks.attribute_tasks`) it is each line's task;
    otherwise the task is the one named by the line's own branch.  A `user`
    column likewise is each line's user, by default 'self'.  Each row
    also carries `_order`, the (transcript_id, line_no, block) arrival order
    that decides which copy of a repeated key is stored first; a message's
    block is -1, so it comes before its tool uses.

    All three kinds are built from one pass: every line yields an array of what tells
    its events apart, `inline` flattens them, and the fields they share are added after.
    """
    if "task_id" not in facts.columns:
        facts = facts.withColumn("task_id", extract_task_id(F.col("git_branch")))

    counts = F.coalesce(is_message(), F.lit(False))

    def part(kind: str, tool: Column, tool_use_id: Column, block: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("event"), tool.alias("tool"), tool_use_id.alias("tool_use_id"), block.cast("int").alias("block")
        )

    null_str = F.lit(None).cast("string")
    message = F.array(part("message", null_str, null_str, F.lit(-1)))
    tool_uses = F.transform(
        F.filter("blocks", lambda b: b["type"] == "tool_use"), lambda b, i: part("tool_use", b["name"], null_str, i)
    )
    indexed = F.transform("blocks", lambda b, i: F.struct(b.alias("b"), i.alias("i")))
    errors = F.transform(
        F.filter(indexed, lambda x: (x["b"]["type"] == "tool_result") & x["b"]["is_error"]),
        lambda x: part("error", null_str, x["b"]["tool_use_id"], x["i"]),
    )
    fails = (F.col("role") == "user") & F.exists("blocks", lambda b: (b["type"] == "tool_result") & b["is_error"])
    rows = facts.where(counts | fails).select(
        *facts.columns,
        F.inline(F.when(counts, F.concat(message, tool_uses)).otherwise(errors)),
    )

    is_message_event, is_error = F.col("event") == "message", F.col("event") == "error"
    tools = _tool_blocks()
    message_meta = F.to_json(
        F.struct(
            F.col("stop_reason").alias("stop_reason"),
            F.col("latency_ms").alias("latency_ms"),
            F.coalesce(F.size(tools), F.lit(0)).alias("n_tools"),
            F.coalesce(F.transform(tools, lambda b: b["name"]), F.array().cast("array<string>")).alias("tools"),
            F.coalesce(F.col("u_web_search"), F.lit(0)).alias("web_search"),
            F.coalesce(F.col("u_web_fetch"), F.lit(0)).alias("web_fetch"),
            F.col("service_tier").alias("service_tier"),
            F.col("git_branch").alias("gitBranch"),
        ),
        _MESSAGE_META_OPTIONS,
    )
    error_meta = F.to_json(F.struct("tool_use_id"), _MESSAGE_META_OPTIONS)
    part_id = F.concat(
        F.coalesce("uuid", F.lit("undefined")), F.when(is_error, F.lit(":e")).otherwise(F.lit(":t")), F.col("block").cast("string")
    )

    def counter(name: str) -> Column:
        return F.when(is_message_event, F.coalesce(name, F.lit(0))).otherwise(F.lit(0)).cast("long")

    return rows.select(
        "ts",
        F.lit("claude-code").alias("source"),
        F.coalesce("session_id_raw", F.lit("unknown")).alias("session_id"),
        (F.col("user") if "user" in facts.columns else F.lit(SELF)).alias("user"),
        "event",
        "tool",
        _project(F.col("cwd")).alias("project"),
        "task_id",
        F.when(~is_error, F.col("model")).alias("model"),
        counter("u_in").alias("tokens_in"),
        counter("u_out").alias("tokens_out"),
        counter("u_cache_read").alias("cache_read"),
        counter("u_cache_write").alias("cache_write"),
        F.lit(None).cast("decimal(18,8)").alias("cost_usd"),
        F.when(is_message_event, F.col("uuid")).otherwise(part_id).alias("ext_id"),
        F.when(is_message_event, message_meta).when(is_error, error_meta).otherwise(F.lit("{}")).alias("meta"),
        F.struct("transcript_id", "line_no", "block").alias("_order"),
    )
