"""Reports over users, prices and whole report sets, against SQL and plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute as B
from tests.conftest import assert_same_rows, data_root, duck, spark_rows
from usagelens.functions.tasks import extract_task_id
from usagelens.operators import reports as R
from usagelens.plans import ingest as PI
from usagelens.plans import reports as P
from usagelens.plans import transcripts as PT

FOLDERS = ["sf0.01", "odd"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def users(folder: str) -> dict[str, str]:
    return {s: u or "self" for s, u in table(folder, "session_users").itertuples(index=False)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_cost_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(P.task_cost_job(spark, path)), duck(path).execute(P.TASK_COST_SQL).fetchall())


def test_messages_have_no_price_without_a_price_list(spark):
    ev = P.events(spark, os.path.join(data_root(), "sf0.001"))
    got = R.task_cost(ev, {}).agg(F.sum("unpriced_messages")).first()[0]
    assert got == ev.where("event = 'message' AND cost_usd IS NULL").count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_usage_audit(spark, folder):
    lines = table(folder, "transcript_lines")
    recs = B.line_records(lines[["transcript_id", "line_no", "line"]].itertuples(index=False))
    messages = defaultdict(list)
    for row in B.messages(recs, B.latencies(recs)):
        key = recs[row[0], row[1]]["message"].get("id")
        messages[row[5], key if isinstance(key, str) else row[:2]].append(row[8:12])
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for (model, _), counters in messages.items():
        once, every = sum(map(max, zip(*counters))), sum(map(sum, counters))
        totals[model] = [a + b for a, b in zip(totals[model], (len(counters), 1, every, once))]
    expected = [(model, n, m, every, once, every - once) for model, (n, m, every, once) in totals.items()]
    assert_same_rows(spark_rows(PT.repeated_usage_audit_job(spark, os.path.join(data_root(), folder))), expected)


def test_precomputed_reports_equal_the_single_ones(spark):
    path = os.path.join(data_root(), "sf0.01")
    ev, stored = P.events(spark, path), P.precompute_reports_job(spark, path).toPandas()
    assert not stored.duplicated(["report", "period", "grouping", "source_filter", "bucket", "measure"]).any()
    for report, group, period, options in [
        (R.query_usage, "day", "all", {}), (R.query_usage, "tool", "7d", {}), (R.token_usage, "day", "all", {}),
        (R.token_usage, "model", "30d", {"source": "cursor"}), (R.token_usage, "task_id", "24h", {"source": "claude-code"}),
        (R.latency_stats, "model", "30d", {}), (R.productivity, "day", "all", {}), (R.productivity, "user", "7d", {}),
    ]:
        single = report(ev, group_by=group, period=period, as_of=P.REPORT_AS_OF, **options)
        expected = [
            (row["bucket"], name, None if value is None else round(float(value), 4))
            for row in single.collect() for name, value in row.asDict().items() if name != "bucket"
        ]
        source = options.get("source")
        chosen = stored[(stored.report == report.__name__) & (stored.grouping == group) & (stored.period == period)]
        chosen = chosen[chosen.source_filter == source] if source else chosen[chosen.source_filter.isna()]
        got = [(b, m, None if v is None else float(v)) for b, m, v in chosen[["bucket", "measure", "value"]].itertuples(index=False)]
        assert_same_rows(got, expected)


def test_project_keys_replace_the_usual_ones(spark):
    texts = {"feat_PAY-9": "PAY-9", "PAY-9 in UTF-8": "PAY-9", "fix/pay-9": None, "PAY-9 or PAY-8": None, "ABC-1": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", extract_task_id("t", PI.PROJECT_KEY_PATTERN)).collect()
    assert {t: key for t, key in got} == texts


def test_custom_key_effort_with_the_usual_pattern_is_that_of_the_rebuilt_table(spark):
    path = os.path.join(data_root(), "sf0.001")
    usual = R.every_task(PI.rebuild_event_table_job(spark, path))
    assert_same_rows(spark_rows(PI.custom_key_effort_job(spark, path, PI.DEFAULT_TASK_PATTERN)), spark_rows(usual))
    custom = {r.task_id for r in PI.custom_key_effort_job(spark, path).collect()}
    assert custom and not any(t.startswith("UTF-") for t in custom)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_team_usage_splits_the_rebuilt_table_by_person(spark, folder):
    path, known = os.path.join(data_root(), folder), users(folder)
    report = {r.user: r for r in PI.team_usage_report_job(spark, path).collect()}
    totals = PI.rebuild_event_table_job(spark, path).agg(
        F.count_if(F.col("event") == "message"), F.sum(R.total_tokens())
    ).first()
    assert (sum(r.messages for r in report.values()), sum(r.tokens for r in report.values())) == tuple(totals)

    lines = table(folder, "transcript_lines")
    recs = B.line_records(lines[["transcript_id", "line_no", "line"]].itertuples(index=False))
    uses, seen = defaultdict(int), set()
    for row in sorted(B.tool_uses(recs, B.latencies(recs)), key=lambda r: r[:3]):
        if row[3] not in seen:
            seen.add(row[3])
            uses[known.get(row[0], "self")] += 1
    assert {u: r.tool_uses for u, r in report.items() if r.tool_uses} == dict(uses)
