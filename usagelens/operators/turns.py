"""What happens between the lines of a transcript: tool calls with their results, and prompts with what they caused.

Both need lines to be matched with other lines of the same transcript.  Calls and
results meet by a grouped aggregate on the call's id, which Spark combines before the
shuffle; prompts are carried forward as `carry_forward` describes.  Either way only a
few narrow fields leave the task that parsed a line.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.time import iso_instant
from usagelens.operators.percentiles import rank_percentiles
from usagelens.operators.transcripts import carry_forward, chunked, is_message, parse_objects, timestamp_text


def _text(value: Column, path: str) -> Column:
    """The value at `path` if it is text."""
    return F.when(
        F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING", F.try_variant_get(value, path, "string")
    )


def tool_calls(lines: DataFrame) -> DataFrame:
    """One row per tool call of the raw `lines`: `transcript_id`, `tool`, `answered`, `failed` and `took_ms`.

    Blocks of one transcript with the same id are one call, taken from the first of them;
    a block without a text id is a call of its own.  `took_ms` runs to the first result
    and is NULL without one, or when either line has no valid time.  Results without a
    call are left out; copies of a landed line change nothing.
    """
    role = F.try_variant_get("record", "$.message.role", "string")
    content = F.try_variant_get("record", "$.message.content", "array<variant>")
    parsed = parse_objects(lines, ["transcript_id", "line_no"]).select(
        "transcript_id", "line_no", role.alias("role"), iso_instant(timestamp_text()).alias("ts"),
        F.posexplode(content).alias("position", "block"),
    )
    kind = F.try_variant_get("block", "$.type", "string")
    is_call = (F.col("role") == "assistant") & (kind == "tool_use")
    is_result = (F.col("role") == "user") & (kind == "tool_result")
    failed = F.to_json(F.try_variant_get("block", "$.is_error", "variant")) == F.lit("true")
    blocks = parsed.where(is_call | is_result).select(
        "transcript_id", "line_no", "position", "ts", is_call.alias("is_call"),
        F.when(is_call, _text(F.col("block"), "$.id")).otherwise(_text(F.col("block"), "$.tool_use_id")).alias("call_id"),
        F.when(is_call, F.try_variant_get("block", "$.name", "string")).alias("tool"),
        F.coalesce(is_result & failed, F.lit(False)).alias("failed"),
    )
    alone = F.when(F.col("call_id").isNull(), F.struct("line_no", "position"))
    first = F.struct("line_no", "position", "ts", "tool")
    matched = (
        blocks.where(F.col("is_call") | F.col("call_id").isNotNull())
        .groupBy("transcript_id", "call_id", alone.alias("alone"))
        .agg(
            F.min(F.when(F.col("is_call"), first)).alias("call"),
            F.min(F.when(~F.col("is_call"), first)).alias("result"),
            F.bool_or("failed").alias("failed"),
        )
    )
    took = F.unix_millis("result.ts") - F.unix_millis("call.ts")
    return matched.where(F.col("call").isNotNull()).select(
        "transcript_id",
        F.col("call.tool").alias("tool"),
        F.col("result").isNotNull().alias("answered"),
        "failed",
        F.when(took.isNotNull(), F.greatest(took, F.lit(0))).alias("took_ms"),
    )


def tool_reliability(calls: DataFrame) -> DataFrame:
    """Per tool of `tool_calls`: how many calls were answered and failed, and the median and 95th percentile of their time.

    Callers with large inputs pass staged calls, since they are read twice.
    """
    counts = calls.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("answered").alias("answered"), F.count_if("failed").alias("failed")
    )
    times = rank_percentiles(calls, ["tool"], "took_ms", (50, 95), fractional=True).withColumnRenamed("tool", "timed")
    # Whole numbers keep the rounding of halves exact.
    rate = F.expr("(20000 * failed + calls) div (2 * calls)").cast("decimal(9,0)") * F.lit("0.0001").cast("decimal(5,4)")
    return counts.join(times, F.col("tool").eqNullSafe(F.col("timed")), "left").select(
        "tool", "calls", "answered", "failed",
        rate.cast("decimal(5,4)").alias("error_rate"),
        F.col("p50").alias("p50_ms"),
        F.col("p95").alias("p95_ms"),
    )


def turn_parts(fields: DataFrame) -> DataFrame:
    """The lines of `line_fields` that are prompts or cause events, with the number of events of each kind.

    A prompt is a user line whose content is text, or an array without a tool result.
    """

    from_user = F.col("role") == "user"
    answers = F.exists("blocks", lambda b: F.coalesce(b["type"] == "tool_result", F.lit(False)))
    prompt = from_user & (F.col("content_is_text") | (F.col("content_is_array") & ~answers))
    message = F.coalesce(is_message(), F.lit(False))
    tool_uses = F.size(F.filter("blocks", lambda b: b["type"] == "tool_use"))
    errors = F.size(F.filter("blocks", lambda b: (b["type"] == "tool_result") & b["is_error"]))
    counters = [F.coalesce(c, F.lit(0)) for c in ("u_in", "u_out", "u_cache_read", "u_cache_write")]
    return fields.select(
        "transcript_id", "line_no", "ts",
        F.coalesce(prompt, F.lit(False)).alias("is_prompt"),
        message.cast("long").alias("messages"),
        F.when(message, tool_uses).otherwise(0).cast("long").alias("tool_uses"),
        F.when(from_user, errors).otherwise(0).cast("long").alias("errors"),
        F.when(message, reduce(add, counters)).otherwise(0).cast("long").alias("tokens"),
    ).where(F.col("is_prompt") | (F.col("messages") + F.col("errors") > 0))


def usage_per_prompt(parts: DataFrame) -> DataFrame:
    """What followed each prompt until the next one of its transcript, from `turn_parts`.

    Events before a transcript's first prompt have a row with a NULL `prompt_line`.  Line
    order decides, not time.  Callers with large inputs pass staged parts, since they are
    read twice.
    """
    prompt = F.when(F.col("is_prompt"), F.col("line_no"))
    placed = carry_forward(chunked(parts), prompt, "before")
    return placed.groupBy("transcript_id", F.coalesce(prompt, F.col("before")).alias("prompt_line")).agg(
        F.max(F.when(F.col("is_prompt"), F.col("ts"))).alias("asked"),
        F.max(F.when(~F.col("is_prompt"), F.col("ts"))).alias("finished"),
        *[F.sum(c).alias(c) for c in ("messages", "tool_uses", "errors", "tokens")],
    )
