"""Input that is almost right is refused, and nothing is lost or stored twice on the way.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.conftest import sf_dir
from usagelens.functions.json import parse_json_text
from usagelens.functions.time import epoch_millis, epoch_millis_to_ts, iso_instant
from usagelens.operators.events import validate_events
from usagelens.operators.reports import latency_stats
from usagelens.operators.transcripts import line_facts
from usagelens.plans.ingest import live_sync_events
from usagelens.schema import EVENT_SCHEMA
from usagelens.session import configure
from usagelens.sources.event_table import EventTable


def values(spark, texts, column):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", column.alias("v")).collect()
    return [r.v for r in sorted(rows, key=lambda r: r.n)]


def test_text_after_a_json_value_is_refused(spark):
    good = ['{"a":1}', ' {"a": [1, {}]} ', "[1]", "3", '"x"']
    bad = ["1,2", "1],[2", '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},"b":2', "", " ", None, "{"]
    assert values(spark, good + bad, parse_json_text("text").isNotNull()) == [True] * len(good) + [False] * len(bad)


def test_lines_and_meta_with_junk_after_them(spark):
    configure(spark)
    lines = [("t", n, text) for n, text in enumerate(['{"a":1}', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}}'])]
    assert [r.line_no for r in line_facts(spark.createDataFrame(lines, "transcript_id string, line_no long, line string")).collect()] == [0]
    event = dict.fromkeys(["tokens_in", "tokens_out", "cache_read", "cache_write"], 0)
    event |= {"ts": dt.datetime(2026, 9, 1), "source": "cursor", "event": "stop", "session_id": "s", "user": "u"}
    rows = spark.createDataFrame([event | {"meta": m} for m in ("{}", "{} junk")], EVENT_SCHEMA).selectExpr("if(meta = '{}', 1, 2) event_id", "*")
    assert [(r.event_id, r.violations) for r in validate_events(rows).collect()] == [(2, ["meta"])]


def test_reports_ignore_meta_with_text_after_it(spark):
    configure(spark)
    event = dict.fromkeys(["tokens_in", "tokens_out", "cache_read", "cache_write"], 0)
    event |= {"ts": dt.datetime(2026, 9, 1), "source": "claude-code", "event": "message", "session_id": "s", "user": "u"}
    meta = ['{"latency_ms":7}', '{"latency_ms":5} junk', '{"latency_ms":5},{"latency_ms":5}', '[{"latency_ms":5}]', "null", "", None]
    rows = spark.createDataFrame([event | {"meta": m} for m in meta], EVENT_SCHEMA)
    assert [(r.turns, r.max_ms) for r in latency_stats(rows, "model", period="all").collect()] == [(1, 7)]


def test_only_whole_instants_are_times(spark):
    configure(spark)
    good = ["2026-09-01T10:00:00Z", "2026-09-01T10:00:00.123Z", "2026-09-01T12:00:00+02:00"]
    bad = ["10:00:00", "2026", "2026-09-01", "2026-09-01T10:00:00", "2026-09-01T10:00:00 Europe/Berlin", "", None]
    got = values(spark, good + bad, iso_instant("text"))
    assert [t and t.replace(microsecond=0) for t in got] == [got[0]] * 3 + [None] * len(bad) and got[0]


def test_only_text_moves_the_latency_clock(spark):
    configure(spark)
    stamps = ['"2026-09-01T10:00:00Z"', "1788000000000", '"2026-09-01T10:00:05Z"']
    lines = [("t", n, f'{{"timestamp": {s}}}') for n, s in enumerate(stamps)]
    facts = line_facts(spark.createDataFrame(lines, "transcript_id string, line_no long, line string")).collect()
    assert {r.line_no: r.latency_ms for r in facts} == {0: None, 1: None, 2: 5000}


def test_digits_beyond_all_dates_are_no_time(spark):
    texts = ["0", "-5", "1788000000000", "17880000000000000", "9" * 18, "9" * 40, "1.5", "x", None]
    assert values(spark, texts, epoch_millis("text")) == [0, -5, 1788000000000] + [None] * 6
    assert [t is None for t in values(spark, texts, epoch_millis_to_ts("text"))] == [False] * 3 + [True] * 6


@pytest.mark.parametrize("folder", [sf_dir("0.01"), sf_dir("0.1")])
def test_live_pulls_bring_their_daily_rows(spark, folder):
    """Also those whose billing page is empty."""
    configure(spark)
    got = {r.ext_id for r in live_sync_events(spark, folder).where("event = 'productivity'").select("ext_id").collect()}
    expected = duckdb.sql(
        f"""WITH rows AS (SELECT unnest(data) AS d FROM '{folder}/daily_pages.parquet' WHERE pull_id IN
                (SELECT pull_id FROM '{folder}/usage_pages.parquet' WHERE owner_email IS NOT NULL))
            SELECT DISTINCT concat('cursor-daily:', coalesce(d.userId::VARCHAR, 'undefined'), ':', d.day) FROM rows WHERE d.day IS NOT NULL"""
    ).fetchall()
    assert expected and {k for k, in expected} <= got


def test_a_batch_offered_again_after_compaction_is_stored_once(spark, tmp_path):
    configure(spark)
    row = {"ts": dt.datetime(2026, 9, 1), "source": "cursor", "event": "stop", "session_id": "s", "user": "u", "meta": "{}"}
    batch = spark.createDataFrame([row | dict.fromkeys(["tokens_in", "tokens_out", "cache_read", "cache_write"], 0)], EVENT_SCHEMA)
    table = EventTable(spark, str(tmp_path / "events"))
    for _ in range(2):
        table.append(batch, "2026-09-02T00:00:00Z", batch_id="7")
        table.compact()
        table.compact()
    assert table.read().count() == 1
