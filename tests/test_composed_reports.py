"""Values of the reports that nest other results, and of counts written as decimals."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows, data_root, duck, spark_rows
from usagelens.operators import events as EV
from usagelens.operators import reports as R
from usagelens.plans import reports as P
from usagelens.schema import EVENT_SCHEMA

FOLDERS = ["sf0.01", "odd"]


def rows(folder: str, sql: str) -> list[tuple]:
    return duck(os.path.join(data_root(), folder)).execute(sql).fetchall()


def event(**fields) -> tuple:
    usual = {"ts": dt.datetime(2026, 10, 5, 12), "source": "claude-code", "session_id": "s", "user": "self",
             "event": "message", "tokens_in": 0, "tokens_out": 0, "cache_read": 0, "cache_write": 0}
    values = usual | fields
    return tuple(values.get(name) for name in EVENT_SCHEMA.names)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tool_stats_holds_summary_and_top_tools(spark, folder):
    (got,) = spark_rows(P.tool_stats_job(spark, os.path.join(data_root(), folder)))
    (summary,) = rows(folder, P.TOOL_SUMMARY_SQL)
    assert got[:5] == pytest.approx(summary)
    assert list(got[5]) == rows(folder, P.TOP_FIFTEEN_TOOLS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_stats_nests_the_parts_of_each_task(spark, folder):
    stats = P.task_stats_job(spark, os.path.join(data_root(), folder))
    models, tools = defaultdict(list), defaultdict(list)
    for task, *entry in rows(folder, P.TASK_MODELS_SQL):
        models[task].append(tuple(entry))
    for task, tool, uses, _ in sorted(rows(folder, P.TASK_TOOLS_SQL), key=lambda r: r[3]):
        tools[task].append((tool, uses))

    scalars = stats.drop("models", "top_tools", "error_pct", "has_data")
    totals = duck(os.path.join(data_root(), folder)).execute(
        f"SELECT t.*, l.* EXCLUDE (task_id) FROM ({P.TASK_TOTALS_SQL}) t JOIN ({P.TASK_LATENCY_SQL}) l USING (task_id)"
    )
    expected = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in totals.fetchall()]
    assert_same_rows(spark_rows(scalars), expected)

    for row in stats.collect():
        assert [tuple(m) for m in row.models] == models[row.task_id]
        assert [tuple(t) for t in row.top_tools] == tools[row.task_id]
        assert row.has_data == (row.messages > 0)
        percent = row.errors * 100 / row.tool_uses if row.tool_uses else 0
        assert abs(row.error_pct - percent) <= 0.05 + 1e-9


def test_ingest_report_counts_offered_and_written(spark):
    offered = [event(ext_id="a"), event(ext_id="a"), event(ext_id="b"), event(), event(),
               event(event="error", ext_id="stored")]
    stored = spark.createDataFrame([event(event="error", ext_id="stored")], EVENT_SCHEMA)
    batch = spark.createDataFrame(offered, EVENT_SCHEMA)
    written = EV.events_to_write(batch, stored, "2026-11-02T12:00:00Z")
    assert_same_rows(spark_rows(EV.ingest_report(batch, written)),
                     [("claude-code", "message", 5, 4), ("claude-code", "error", 1, 0)])


def test_latency_written_as_a_decimal_counts(spark):
    """Text, overlong numbers and non-objects are no latency."""
    metas = ['{"latency_ms": 1500.0}', '{"latency_ms": 1.5e3}', '{"latency_ms": 30}', '{"latency_ms": "40"}',
             '{"latency_ms": "NaN"}', '{"latency_ms": 1e300}', '{"latency_ms": null}', "[1]", None]
    ev = spark.createDataFrame([event(meta=m) for m in metas], EVENT_SCHEMA)
    got = spark_rows(R.latency_stats(ev, period="all"))
    assert got == [("2026-10-05", 3, 1010, 1500, 1500, 1500)]


def test_task_stats_reads_the_events_once(spark):
    ev = P.events(spark, os.path.join(data_root(), FOLDERS[0]))
    plan = R.task_counts(ev)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "usage_events" not in R.task_stats(ev)._jdf.queryExecution().executedPlan().toString()
