"""Tool calls and prompts against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import brute as B
from tests.conftest import assert_same_rows, spark_rows
from tests.test_transcripts import _landed, _py_ts, folder
from usagelens.operators import transcripts as TR
from usagelens.operators import turns as TU
from usagelens.plans import transcripts as PT
from usagelens.session import configure


def _blocks(record, role, kind):
    message = record.get("message")
    if isinstance(message, dict) and message.get("role") == role and isinstance(message.get("content"), list):
        for at, block in enumerate(message["content"]):
            if isinstance(block, dict) and block.get("type") == kind:
                yield at, block


def _reliability(recs):
    calls, results = {}, defaultdict(list)
    for (tid, no), r in sorted(recs.items()):
        for at, b in _blocks(r, "assistant", "tool_use"):
            key = b["id"] if isinstance(b.get("id"), str) else (no, at)
            calls.setdefault((tid, key), (b.get("name"), B.iso(r.get("timestamp"))))
        for at, b in _blocks(r, "user", "tool_result"):
            if isinstance(b.get("tool_use_id"), str):
                results[tid, b["tool_use_id"]].append((B.iso(r.get("timestamp")), b.get("is_error") is True))
    tools = defaultdict(list)
    for key, (tool, at) in calls.items():
        found = results.get(key, [])
        took = max(0, B.millis(found[0][0]) - B.millis(at)) if found and found[0][0] and at else None
        tools[tool].append((bool(found), any(bad for _, bad in found), took))
    rows = []
    for tool, made in tools.items():
        failed, times = sum(m[1] for m in made), sorted(m[2] for m in made if m[2] is not None)
        rate = (Decimal(failed) / len(made)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        p50, p95 = (times[math.floor(p * (len(times) - 1))] if times else None for p in (0.5, 0.95))
        rows.append((tool, len(made), sum(m[0] for m in made), failed, float(rate), p50, p95))
    return rows


def _is_prompt(record):
    message = record.get("message")
    if not isinstance(message, dict) or message.get("role") != "user":
        return False
    content = message.get("content")
    return isinstance(content, str) or (isinstance(content, list) and not any(_blocks(record, "user", "tool_result")))


def _per_prompt(recs):
    lat = B.latencies(recs)
    events = defaultdict(list)
    for row in B.messages(recs, lat):
        events[row[:2]].append((0, row[2], sum(row[8:12])))
    for row in B.tool_uses(recs, lat):
        events[row[:2]].append((1, row[5], 0))
    for row in B.tool_errors(recs, lat):
        events[row[:2]].append((2, row[5], 0))
    out, current = {}, {}
    for tid, no in sorted(recs):
        if _is_prompt(recs[tid, no]):
            current[tid] = no
            out[tid, no] = [lat[tid, no][0], None, 0, 0, 0, 0]
        for kind, ts, tokens in events[tid, no]:
            row = out.setdefault((tid, current.get(tid)), [None, None, 0, 0, 0, 0])
            row[1] = max(filter(None, (row[1], ts)), default=None)
            row[2 + kind] += 1
            row[5] += tokens
    return [(*key, _py_ts(r[0]), _py_ts(r[1]), *r[2:]) for key, r in out.items()]


@pytest.fixture(scope="module", params=["0.01", "odd"])
def case(request):
    return request.param, B.line_records(_landed(request.param))


def test_tool_reliability(spark, case):
    scale, recs = case
    assert_same_rows(spark_rows(PT.tool_reliability_job(spark, folder(scale))), _reliability(recs))


def test_usage_per_prompt(spark, case):
    scale, recs = case
    assert_same_rows(spark_rows(PT.usage_per_prompt_job(spark, folder(scale))), _per_prompt(recs))


def test_repeated_ids_and_far_prompts(spark):
    """Made-up lines: ids that repeat or are no text, results before and after their call, a prompt far above its events."""
    configure(spark)

    def line(no, role, content, ts="2026-08-03T10:00:00Z", **message):
        return "t", no, json.dumps({"timestamp": ts, "message": {"role": role, "content": content, **message}})

    def call(name, key):
        return {"type": "tool_use", "name": name, "id": key}

    def result(key, bad=None):
        return {"type": "tool_result", "tool_use_id": key, "is_error": bad}

    rows = [
        line(0, "assistant", [call("A", "x"), call("B", "x"), call("B", 7), call("B", 7)], usage={"input_tokens": 3}),
        line(1, "user", ""),
        line(2, "user", [result("x"), result("x", True), result(7, True), result("none", True)], "2026-08-03T10:00:02Z"),
        line(9000, "assistant", "done", "no time", usage={}),
        line(9001, "user", [None, {"text": "next"}]),
        line(9002, "user", None),
    ]
    rows.append(rows[0])
    recs = B.line_records(rows)
    lines = spark.createDataFrame(rows, "transcript_id string, line_no bigint, line string")
    assert_same_rows(spark_rows(TU.tool_reliability(TU.tool_calls(lines))), _reliability(recs))
    assert_same_rows(spark_rows(TU.usage_per_prompt(TU.turn_parts(TR.line_fields(lines)))), _per_prompt(recs))
