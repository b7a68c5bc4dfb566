"""Transcript normaliser jobs against the plain-Python twins in `tests.brute`."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from tests import brute as B
from tests.conftest import assert_same_rows, data_root, spark_rows
from usagelens.operators import transcripts as TR
from usagelens.plans import transcripts as PT
from usagelens.session import configure

SCALES = ["0.01", "odd"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), "odd" if scale == "odd" else f"sf{scale}")


def _landed(scale: str):
    df = pd.read_parquet(os.path.join(folder(scale), "transcript_lines.parquet"))
    return list(zip(df.transcript_id, df.line_no.astype(int), df.line))


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    scale = request.param
    recs = B.line_records(_landed(scale))
    return scale, recs, B.latencies(recs)


def _py_ts(v):
    return None if v is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()


def _norm(rows, ts_index):
    out = []
    for r in rows:
        r = list(r)
        r[ts_index] = _py_ts(r[ts_index])
        out.append(tuple(tuple(x) if isinstance(x, list) else x for x in r))
    return out


def _spark(df):
    return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in spark_rows(df)]


def test_turn_latency(spark, case):
    scale, recs, lat = case
    expected = [(tid, no, _py_ts(ts), ms) for (tid, no), (ts, ms) in lat.items()]
    assert_same_rows(spark_rows(PT.turn_latency_job(spark, folder(scale))), expected)


def test_transcript_messages(spark, case):
    scale, recs, lat = case
    assert_same_rows(_spark(PT.transcript_messages_job(spark, folder(scale))), _norm(B.messages(recs, lat), 2))


def test_transcript_tool_uses(spark, case):
    scale, recs, lat = case
    assert_same_rows(_spark(PT.transcript_tool_uses_job(spark, folder(scale))), _norm(B.tool_uses(recs, lat), 5))


def test_transcript_tool_errors(spark, case):
    scale, recs, lat = case
    assert_same_rows(_spark(PT.transcript_tool_errors_job(spark, folder(scale))), _norm(B.tool_errors(recs, lat), 5))


def test_read_transcripts_counts_distinct_parsable_lines(spark, case):
    scale, recs, _ = case
    got = PT.read_transcripts_job(spark, folder(scale))
    keys = {(r[0], r[1]) for r in got.select("transcript_id", "line_no").collect()}
    # Every JSON object line is there; other JSON values (arrays, numbers) may be too.
    assert set(recs) <= keys
    assert got.count() == len(keys)


def test_transcript_events_union_matches_parts(spark):
    sf = folder("0.01")
    ev = PT.transcript_events_job(spark, sf)
    counts = {r["event"]: r["count"] for r in ev.groupBy("event").count().collect()}
    assert counts.get("message") == PT.transcript_messages_job(spark, sf).count()
    assert counts.get("tool_use") == PT.transcript_tool_uses_job(spark, sf).count()
    assert counts.get("error", 0) == PT.transcript_tool_errors_job(spark, sf).count()
    metas = [json.loads(r["meta"]) for r in ev.where("event = 'message'").select("meta").limit(50).collect()]
    assert all(set(m) == {"stop_reason", "latency_ms", "n_tools", "tools", "web_search", "web_fetch",
                          "service_tier", "gitBranch"} for m in metas)


def test_latency_carries_across_chunks(spark):
    """Lines far apart in one file still see the previous timestamp; a bad one voids the next latency."""
    configure(spark)
    # Made-up transcript lines, one with a deliberately broken timestamp and a blank re-landed line.
    rows = [
        ("t1", 0, '{"timestamp": "2026-08-03T10:00:00.000Z"}'),
        ("t1", 9000, '{"type": "summary"}'),
        ("t1", 20000, '{"timestamp": "2026-08-03T10:00:01.500Z"}'),
        ("t1", 20001, '{"timestamp": "not a time"}'),
        ("t1", 20002, '{"timestamp": "2026-08-03T10:00:03.000+02:00"}'),
        ("t1", 20003, '{"timestamp": "2026-08-03T08:00:04.250Z"}'),
        ("t1", 20004, "   "),
        ("t1", 20004, "   "),
        ("t2", 1, '{"timestamp": "2026-08-03T10:00:05.000Z"}'),
    ]
    lines = spark.createDataFrame(rows, "transcript_id string, line_no bigint, line string")
    got = {(r[0], r[1]): r[3] for r in TR.turn_latency(TR.line_facts(lines)).collect()}
    assert got == {
        ("t1", 0): None, ("t1", 9000): None, ("t1", 20000): 1500, ("t1", 20001): None,
        ("t1", 20002): None, ("t1", 20003): 1250, ("t2", 1): None,
    }
