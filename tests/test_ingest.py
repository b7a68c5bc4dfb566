"""Editor-feed and ingest jobs: DuckDB statements, brute-force twins and idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute as B
from tests.conftest import assert_same_rows, data_root, duck, frame_rows, spark_rows
from usagelens.operators import events as EV
from usagelens.plans import editor as PE
from usagelens.plans import ingest as PI
from usagelens.plans import transcripts as PT
from usagelens.sources.event_table import EventTable


def folder(scale: str) -> str:
    return os.path.join(data_root(), "odd" if scale == "odd" else f"sf{scale}")


SQL_CASES = [
    (PE.read_usage_pages_job, PE.FLAT_USAGE_PAGES_SQL),
    (PE.usage_fingerprint_job, PE.USAGE_KEYS_SQL),
    (PE.usage_messages_job, PE.USAGE_MESSAGE_FIELDS_SQL),
    (PE.filter_usage_rows_job, PE.USAGE_ROWS_IN_WINDOW_SQL),
    (PE.dedup_events_job, PE.FIRST_BILLING_ARRIVALS_SQL),
    (PE.read_daily_pages_job, PE.FLAT_DAILY_PAGES_SQL),
    (PE.productivity_events_job, PE.DAILY_EVENT_FIELDS_SQL),
    (PI.append_events_job, PI.REOFFERED_EVENTS_SQL),
    (PI.validate_events_job, PI.EVENT_VIOLATIONS_SQL),
    (PI.quarantine_invalid_events_job, PI.QUARANTINE_REASONS_SQL),
    (PI.backfill_billing_job, PI.NEW_BILLING_EVENTS_30D_SQL),
    (PI.ingest_daily_productivity_job, PI.NEW_DAILY_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    actual = spark_rows(job(spark, folder(scale)))
    expected = frame_rows(duck(folder(scale)).execute(sql).fetchdf())
    assert_same_rows(actual, expected)


def test_fingerprint_example(spark):
    from usagelens.operators.editor import usage_fingerprint

    # Made-up billing row from the key's definition.
    rows = spark.createDataFrame(
        [("1704067200000", "c1", "model-a", "a@example.com", "12.500000")],
        "timestamp string, conversation_id string, model string, user_email string, charged_cents string",
    ).withColumn("charged_cents", F.col("charged_cents").cast("decimal(18,6)"))
    assert rows.select(usage_fingerprint(rows)).first()[0] == "cursor:edf9bb5bad6b1d2ddfddc972"
    assert B.fingerprint({"timestamp": "1704067200000", "conversationId": "c1", "model": "model-a",
                          "userEmail": "a@example.com", "chargedCents": __import__("decimal").Decimal("12.5")}
                         ) == "cursor:edf9bb5bad6b1d2ddfddc972"


def _stop_rows(scale):
    df = pd.read_parquet(os.path.join(folder(scale), "hook_payloads.parquet")).drop_duplicates("seq")
    out = []
    for p in df[df.kind == "stop"].itertuples(index=False):
        received = pd.Timestamp(p.received_at).tz_convert("UTC").tz_localize(None).to_pydatetime()
        conv = p.conversation_id
        gen = p.generation_id
        ms = B.millis(received.replace(tzinfo=dt.timezone.utc))
        ext = "cursor-turn:" + (gen if gen is not None else f"{conv if conv is not None else 'undefined'}:{ms}")
        roots = p.workspace_roots
        root = roots[0] if roots is not None and len(roots) > 0 else None
        project = root.split("/")[-1] if root is not None else None
        task = B.task_key(p.branch) if root is not None else None
        out.append((int(p.seq), received, conv if conv is not None else "unknown", ext, project, task,
                    p.model, p.status, gen))
    return out


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_stop_events(spark, scale):
    assert_same_rows(spark_rows(PE.stop_events_job(spark, folder(scale))), _stop_rows(scale))


def test_ingest_stop_payloads_stores_one_per_key(spark):
    sf = folder("0.01")
    stored = {r[0] for r in duck(sf).execute(
        "SELECT ext_id FROM usage_events WHERE source = 'cursor' AND ext_id IS NOT NULL").fetchall()}
    expected = {r[3] for r in _stop_rows("0.01")} - stored
    got = PI.ingest_stop_payloads_job(spark, sf)
    keys = [r[0] for r in got.select("ext_id").collect()]
    assert sorted(keys) == sorted(expected)


def _brute_transcript_events(scale):
    df = pd.read_parquet(os.path.join(folder(scale), "transcript_lines.parquet"))
    recs = B.line_records(list(zip(df.transcript_id, df.line_no.astype(int), df.line)))
    lat = B.latencies(recs)
    rows = []
    for m in B.messages(recs, lat):
        rows.append(((m[0], m[1], -1), "message", m[4]))
    for t in B.tool_uses(recs, lat):
        rows.append(((t[0], t[1], t[2]), "tool_use", t[3]))
    for e in B.tool_errors(recs, lat):
        rows.append(((e[0], e[1], e[2]), "error", e[3]))
    return rows


def test_backfill_transcripts_writes_new_keys_once(spark, tmp_path):
    sf = folder("0.01")
    stored = {r[0] for r in duck(sf).execute(
        "SELECT ext_id FROM usage_events WHERE source = 'claude-code' AND ext_id IS NOT NULL").fetchall()}
    first: dict[str, tuple] = {}
    nulls = 0
    for order, event, key in sorted(_brute_transcript_events("0.01"), key=lambda r: r[0]):
        if key is None:
            nulls += 1
        elif key not in first:
            first[key] = (event, key)
    expected = sorted(v for k, v in first.items() if k not in stored)

    table = EventTable(spark, str(tmp_path / "events"), base=os.path.join(sf, "usage_events.parquet"))
    written = PI.backfill_transcripts_job(spark, sf, table)
    got = sorted((r[0], r[1]) for r in written.where("ext_id IS NOT NULL").select("event", "ext_id").collect())
    assert got == expected
    assert written.where("ext_id IS NULL").count() == nulls
    report = {(r["source"], r["event"]): (r["sent"], r["inserted"])
              for r in spark.read.parquet(f"{table.path}/reports/transcripts").collect()}
    assert sum(v[1] for v in report.values()) == written.count()

    again = PI.backfill_transcripts_job(spark, sf, table)
    assert again.where("ext_id IS NOT NULL").count() == 0
    assert again.count() == nulls


def test_retried_batch_replaces_its_output(spark, tmp_path):
    sf = folder("0.01")
    table = EventTable(spark, str(tmp_path / "events"), base=os.path.join(sf, "usage_events.parquet"))
    batch = PI.stop_payload_events(spark, sf)
    one = table.append(batch, PI.INGEST_NOW, batch_id="b1").count()
    two = table.append(batch, PI.INGEST_NOW, batch_id="b1").count()
    assert one == two > 0
    assert table.appended().count() == one
    assert table.append(batch, PI.INGEST_NOW, batch_id="b2").count() == 0


def test_backfill_editor_usage_is_idempotent(spark, tmp_path):
    sf = folder("0.01")
    table = EventTable(spark, str(tmp_path / "events"), base=os.path.join(sf, "usage_events.parquet"))
    first = {r["feed"]: (r["read"], r["written"]) for r in PI.backfill_editor_usage_job(spark, sf, table).collect()}
    assert set(first) == {"tokens", "productivity"}
    assert first["tokens"][1] == PI.backfill_billing_job(spark, sf).count()
    second = {r["feed"]: (r["read"], r["written"]) for r in PI.backfill_editor_usage_job(spark, sf, table).collect()}
    assert second == {"tokens": (first["tokens"][0], 0), "productivity": (first["productivity"][0], 0)}


def test_rebuild_keeps_one_row_per_key(spark, tmp_path):
    sf = folder("0.01")
    table = EventTable(spark, str(tmp_path / "events"))
    rebuilt = PI.rebuild_event_table_job(spark, sf, table)
    keyed = rebuilt.where("ext_id IS NOT NULL")
    assert keyed.count() == keyed.select("source", "ext_id").distinct().count()
    candidates = PI.rebuild_candidates(spark, sf)
    keys = set()
    nulls = 0
    for c in candidates:
        for r in c.select("source", "ext_id").collect():
            if r[1] is None:
                nulls += 1
            else:
                keys.add((r[0], r[1]))
    assert keyed.count() == len(keys)
    assert rebuilt.where("ext_id IS NULL").count() == nulls
    assert rebuilt.where("ts IS NULL").count() == 0
    # A second rebuild replaces the first instead of adding to it.
    assert PI.rebuild_event_table_job(spark, sf, table).count() == rebuilt.count()


def test_with_event_defaults_and_new_events(spark):
    sf = folder("0.01")
    batch = PT.transcript_events_job(spark, sf)
    done = PI.with_event_defaults_job(spark, sf)
    assert done.count() == batch.count()
    assert done.where("ts IS NULL OR meta IS NULL OR tokens_in IS NULL").count() == 0
    now = dt.datetime(2026, 11, 2, 12, 0)
    assert done.where(F.col("ts") == F.lit(now)).count() == batch.where("ts IS NULL").count()
    stored = {(r[0], r[1]) for r in duck(sf).execute(
        "SELECT source, ext_id FROM usage_events WHERE ext_id IS NOT NULL").fetchall()}
    expected = sum(1 for r in batch.select("source", "ext_id").collect() if r[1] is None or (r[0], r[1]) not in stored)
    assert PI.new_events_job(spark, sf).count() == expected


def test_first_arrivals_keeps_null_keys_and_first_copy(spark):
    # Made-up keyed rows.
    rows = [("s", "k1", 3, "late"), ("s", "k1", 1, "early"), ("s", None, 2, "a"), ("s", None, 2, "a"),
            ("t", "k1", 5, "other source")]
    df = spark.createDataFrame(rows, "source string, ext_id string, _order int, v string")
    got = sorted(tuple(r) for r in EV.first_arrivals(df).collect() if r[1] is not None)
    assert got == [("s", "k1", 1, "early"), ("t", "k1", 5, "other source")]
    assert EV.first_arrivals(df).where("ext_id IS NULL").count() == 2


def test_live_editor_sync_writes_each_key_once(spark):
    sf = folder("0.01")
    got = PI.live_editor_sync_job(spark, sf)
    keyed = got.where("ext_id IS NOT NULL")
    assert keyed.count() == keyed.select("source", "ext_id").distinct().count()
    stored = {r[0] for r in duck(sf).execute(
        "SELECT ext_id FROM usage_events WHERE source = 'cursor' AND ext_id IS NOT NULL").fetchall()}
    assert not ({r[0] for r in keyed.select("ext_id").collect()} & stored)


def test_key_rules_match_brute_force_on_generated_rows(spark):
    """First arrivals and the stored-key check against plain Python on made-up rows with hot and null keys."""
    import random

    rng = random.Random(11)
    sources = ["claude-code", "cursor"]
    keys = [None, "hot"] + [f"k{i}" for i in range(40)]
    batch = []
    for i in range(2500):
        key = "hot" if rng.random() < 0.33 else rng.choice(keys)
        batch.append((rng.choice(sources), key, rng.randint(0, 50), f"v{i}"))
    stored = [(rng.choice(sources), rng.choice(keys[1:])) for _ in range(30)] + [("cursor", None)]
    b = spark.createDataFrame(batch, "source string, ext_id string, _order int, v string")
    e = spark.createDataFrame(stored, "source string, ext_id string")

    first = {}
    for src, key, order, v in batch:
        if key is not None and ((src, key) not in first or (order, v) < first[(src, key)][:2]):
            first[(src, key)] = (order, v)
    stored_set = {(s, k) for s, k in stored if k is not None}
    expected_first = sorted([(s, k, o, v) for (s, k), (o, v) in first.items()]
                            + [r for r in batch if r[1] is None], key=str)
    got_first = sorted((tuple(r) for r in EV.first_arrivals(b).collect()), key=str)
    assert got_first == expected_first

    expected_new = sorted([r for r in batch if r[1] is None or (r[0], r[1]) not in stored_set], key=str)
    got_new = sorted((tuple(r) for r in EV.new_events(b, e).collect()), key=str)
    assert got_new == expected_new


def test_compaction_keeps_rows_and_empties_appended(spark, tmp_path):
    sf = folder("0.01")
    table = EventTable(spark, str(tmp_path / "events"), base=os.path.join(sf, "usage_events.parquet"))
    table.append(PI.stop_payload_events(spark, sf), PI.INGEST_NOW, batch_id="s1")
    table.append(PI.daily_events(spark, sf), PI.INGEST_NOW, batch_id="d1")
    before = spark_rows(table.read())
    after = spark_rows(table.compact())
    assert_same_rows(after, before)
    assert table.appended().count() == 0
    assert table.append(PI.stop_payload_events(spark, sf), PI.INGEST_NOW, batch_id="s2").count() == 0


def test_append_events_function_uses_input_order(spark, tmp_path):
    from usagelens.sources.event_table import append_events

    # Made-up partial events: the second copy of k1 arrives later and is dropped; defaults fill the rest.
    rows = [("cursor", "s", "self", "stop", "k1", 1), ("cursor", "s", "self", "stop", "k1", 2),
            ("cursor", "s", "self", "stop", None, 3), ("cursor", None, "self", "stop", "k2", 4)]
    batch = spark.createDataFrame(rows, "source string, session_id string, user string, event string, "
                                        "ext_id string, tokens_in bigint").coalesce(1)
    path = str(tmp_path / "events")
    got = sorted(((r["ext_id"], r["tokens_in"], r["meta"]) for r in
                  append_events(batch, path, "2026-11-02T12:00:00Z", batch_id="b1").collect()), key=str)
    assert got == sorted([("k1", 1, "{}"), (None, 3, "{}")], key=str)
    again = append_events(batch, path, "2026-11-02T12:00:00Z", batch_id="b2")
    assert [r["ext_id"] for r in again.collect()] == [None]


def test_quarantine_parts_hold_every_event(spark, tables_dir, tmp_path):
    reasons = PI.quarantine_invalid_events_job(spark, tables_dir, str(tmp_path / "out"))
    parts = spark.read.parquet(str(tmp_path / "out"))
    clean = parts.where("part = 'clean'")
    assert parts.count() == spark.read.parquet(os.path.join(tables_dir, "usage_events.parquet")).count()
    assert clean.where("size(violations) > 0").count() == 0
    assert sum(r["rows"] for r in reasons.collect()) >= parts.count() - clean.count() > 0
