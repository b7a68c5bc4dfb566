"""Editor cost per task, final productivity and raw JSON feeds against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import assert_same_rows, data_root, spark_rows
from usagelens.operators import editor as ED
from usagelens.plans import editor as PE
from usagelens.plans import ingest as PI
from usagelens.sources.event_table import EventTable


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _task_cost(messages, stops):
    groups = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for m in messages:
        ends = []
        for s in stops:
            same = m.conversation_id and m.conversation_id == s.conversation_id
            if m.ts and (same or (m.cursor_email and m.cursor_email == s.user_email)):
                if dt.timedelta(0) <= s.ts - m.ts <= dt.timedelta(minutes=30):
                    ends.append((not same, s.ts, s.seq, s.task_id))
        row = groups[min(ends, key=lambda e: e[:3])[3] if ends else None]
        row[0] += 1
        row[1] += not ends
        row[2] += m.tokens_in + m.tokens_out + m.cache_read + m.cache_write
        row[3] += m.cost_usd or 0
    return [(t, *r[:3], float(r[3].quantize(Decimal("0.0001"), ROUND_HALF_UP))) for t, r in groups.items()]


def test_editor_task_cost(spark, folder):
    messages = PE.distinct_messages(spark, folder).collect()
    stops = ED.stop_events(PE.stop_payloads(spark, folder)).collect()
    assert_same_rows(spark_rows(PE.editor_task_cost_job(spark, folder)), _task_cost(messages, stops))


def test_turns_at_the_edges(spark):
    """Made-up messages right at, 30 minutes before and just outside a turn's end; ties, empty names, a null task."""
    at = dt.datetime(2026, 8, 3, 10, 0)
    minute, ms = dt.timedelta(minutes=1), dt.timedelta(milliseconds=1)
    messages = [
        (f"k{n}", ts, c, u, 1, 0, 0, 0, Decimal("0.00005"))
        for n, (ts, c, u) in enumerate([
            (at, "c", None), (at - 30 * minute, "c", "u"), (at - 30 * minute - ms, "c", ""), (at + ms, "c", "u"),
            (at - minute, "", "u"), (at - minute, None, None), (None, "c", "u"), (at - 5 * minute, "d", "u"), (at, "e", "v"),
        ])
    ]
    stops = [(5, at, "c", "w", "PAY-1"), (4, at, "c", "w", "PAY-2"), (6, at - minute, "x", "u", "PAY-3"),
             (7, at + 20 * minute, "d", "", None), (8, at, "", "", "PAY-4"), (9, at, None, None, "PAY-5")]
    m = spark.createDataFrame(messages, "ext_id string, ts timestamp, conversation_id string, cursor_email string, "
                              "tokens_in long, tokens_out long, cache_read long, cache_write long, cost_usd decimal(18,8)")
    s = spark.createDataFrame(stops, "seq long, ts timestamp, conversation_id string, user_email string, task_id string")
    assert_same_rows(spark_rows(ED.editor_task_cost(m, s)), _task_cost(m.collect(), s.collect()))


def test_restated_productivity(spark, folder, tmp_path):
    rows = ED.productivity_events(PE.daily_rows(spark, folder), missing=None).collect()
    counters = [name for _, name, _ in ED.DAILY_COUNTERS]
    expected = {}
    for r in sorted(rows, key=lambda r: (r.pulled_at, r.pull_id, r.position)):
        day = expected.setdefault(r.ext_id, {"first_lines_added": r.lines_added or 0, **dict.fromkeys(["model", "email"])})
        day.update({c: getattr(r, c) for c in ("session_id", "ts", "day")})
        day.update({c: getattr(r, c) for c in ["model", "email", *counters] if getattr(r, c) is not None})
    base = PI.event_table(spark, folder, f"{tmp_path}/events")
    before = base.read()
    stored = {r.ext_id for r in before.where("source = 'cursor'").collect()}
    got = {r.ext_id: r.asDict() for r in PI.restate_productivity_job(spark, folder, base).collect()}
    assert got == {
        key: {"ext_id": key, **dict.fromkeys(counters, 0), **day, "replaced": key in stored} for key, day in expected.items()
    }
    after = base.read()
    assert after.count() == before.count() + sum(not r["replaced"] for r in got.values())
    assert all(r["replaced"] for r in PI.restate_productivity_job(spark, folder, base).collect())
    assert after.exceptAll(base.read()).isEmpty() and base.read().exceptAll(after).isEmpty()


def test_raw_json_files(spark, tmp_path):
    """Made-up deliveries: a whole page, pages cut off or followed by junk, a pull, and payload lines with a broken one."""
    event = {"timestamp": "1785751200000", "model": "m", "chargedCents": 12.345678, "tokenUsage": {"inputTokens": 5}, "new": [1]}
    page = {"page_id": 1, "pull_id": 1, "pulled_at": "2026-08-03T10:00:00.000001Z", "page": 1, "usageEvents": [event, event]}
    pull = {"pull_id": 1, "pulled_at": "2026-08-03T10:00:00Z", "data": [{"userId": "u", "day": "2026-08-03", "totalApplies": 2}]}
    stop = {"seq": 1, "kind": "stop", "received_at": "2026-08-03T10:00:00Z", "generation_id": "g"}
    files = {
        "usage_pages/a/1.json": json.dumps(page, indent=1), "usage_pages/2.json": json.dumps(page)[:-9],
        "usage_pages/3.json": json.dumps(page) + " junk", "usage_pages/4.json": "[]", "usage_pages/5.json": "",
        "daily_pages/1.json": json.dumps(pull), "hook_payloads/1.jsonl": json.dumps(stop) + "\n\n{\"seq\": 2,\n",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    table = EventTable(spark, f"{tmp_path}/events")
    got = {r.event: r for r in PI.ingest_raw_json_job(spark, f"{tmp_path}/in", table).collect()}
    assert sorted(got) == ["message", "productivity", "stop"]
    assert (got["message"].tokens_in, got["message"].cost_usd) == (5, Decimal("0.12345678"))
    assert json.loads(got["productivity"].meta)["applies"] == 2
    aside = spark.read.parquet(f"{table.path}/set_aside").collect()
    assert {(r.feed, r.file.rsplit("/", 1)[1]) for r in aside} == {
        *(("usage_pages", f"{n}.json") for n in (2, 3, 4)), ("hook_payloads", "1.jsonl")
    }
    assert PI.ingest_raw_json_job(spark, f"{tmp_path}/in", table).count() == 0
    assert PI.ingest_raw_json_job(spark, f"{tmp_path}/none", table).count() == 0
