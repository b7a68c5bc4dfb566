"""Session-task jobs against the plain-Python twins in `tests.brute`."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tests import brute as B
from tests.conftest import assert_same_rows, data_root, spark_rows
from usagelens.functions.tasks import extract_explicit_task, extract_task_id
from usagelens.operators import tasks as TK
from usagelens.plans import transcripts as PT

SCALES = ["0.01", "odd"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), "odd" if scale == "odd" else f"sf{scale}")


def _ts(v):
    return None if v is None or v is pd.NaT else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()


def _payload_dicts(scale: str):
    df = pd.read_parquet(os.path.join(folder(scale), "hook_payloads.parquet"))
    rows = []
    for rec in df.to_dict("records"):
        rec = {k: (None if (not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") and pd.isna(v)) else v)
               for k, v in rec.items()}
        rec["received_at"] = _ts(rec["received_at"])
        rec["seq"] = int(rec["seq"])
        rows.append(rec)
    return B.distinct_payloads(rows)


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    scale = request.param
    payloads = _payload_dicts(scale)
    return scale, payloads, B.timeline(payloads)


def test_attribute_tasks(spark, case):
    scale, _, timeline = case
    lines = pd.read_parquet(os.path.join(folder(scale), "transcript_lines.parquet")).drop_duplicates(
        ["transcript_id", "line_no"]
    )
    expected = []
    for rec in lines.itertuples(index=False):
        r = B.parse_object(rec.line)
        if r is None:
            continue
        task, origin = None, None
        if rec.hook_session_id is not None and not pd.isna(rec.collected_at):
            task = B.task_at(timeline, rec.hook_session_id, _ts(rec.collected_at))
            origin = "session" if task is not None else None
        if task is None:
            task = B.task_key(r.get("gitBranch") if isinstance(r.get("gitBranch"), str) else None)
            origin = "branch" if task is not None else None
        expected.append((rec.transcript_id, int(rec.line_no), task, origin))
    assert_same_rows(spark_rows(PT.attribute_tasks_job(spark, folder(scale))), expected)


# Made-up branch names and prompt fragments.
KEY_CASES = [
    ("proj-123", None), ("A-1", None), ("feat_PROJ-9", None), ("ABCDEFGHIJK-1", None),
    ("éPROJ-7", "PROJ-7"), ("UTF-8", "UTF-8"), ("PROJ-1 and PROJ-2", None), ("PROJ-1 then PROJ-1", "PROJ-1"),
    ("feature/CORE-12-login", "CORE-12"), ("", None), (None, None),
]
EXPLICIT_CASES = [
    ("#task proj-42", "PROJ-42"), ("subtask: ab-1x", "AB-1"), ("Tarefa : AB-3 task: CD-4", "AB-3"),
    ("# TASK xy-9 please", "XY-9"), ("no marker PAY-7", None), (None, None),
]


def test_key_extraction_table(spark):
    df = spark.createDataFrame([(t,) for t, _ in KEY_CASES], "t string")
    got = [r[0] for r in df.select(extract_task_id("t")).collect()]
    assert got == [k for _, k in KEY_CASES]
    df = spark.createDataFrame([(t,) for t, _ in EXPLICIT_CASES], "t string")
    got = [r[0] for r in df.select(extract_explicit_task("t")).collect()]
    assert got == [k for _, k in EXPLICIT_CASES]


def test_timeline_rule_on_built_payloads(spark):
    """Explicit markers overwrite; file, branch and prompt hints only fill an empty slot."""
    t0 = dt.datetime(2026, 9, 1, 9, 0)
    # Made-up hook payloads: prompts, branches and an override file invented for the rule.
    rows = [
        (1, "session_start", t0, "s1", None, "feature/AB-1-x", None),
        (2, "prompt", t0 + dt.timedelta(minutes=1), "s1", "look at CD-2", None, None),
        (3, "prompt", t0 + dt.timedelta(days=2), "s1", "#task ef-3", None, None),
        (4, "prompt", t0 + dt.timedelta(days=2), "s1", "task: EF-3 again", None, None),
        (4, "prompt", t0 + dt.timedelta(days=2), "s1", "task: EF-3 again", None, None),
        (5, "session_start", t0, None, None, None, "   spike notes\n"),
        (6, "prompt", t0, "s3", "nothing here", None, None),
    ]
    payloads = spark.createDataFrame(
        rows, "seq bigint, kind string, received_at timestamp, session_id string, prompt string, branch string, task_file string"
    )
    got = sorted((tuple(r) for r in TK.task_timeline(TK.read_hook_payloads(payloads)).collect()), key=str)
    assert got == sorted([
        ("s1", "AB-1", "branch", t0, t0 + dt.timedelta(days=2), 1),
        ("s1", "EF-3", "explicit", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2), 3),
        ("s1", "EF-3", "explicit", t0 + dt.timedelta(days=2), None, 4),
        ("unknown", "spike", "file", t0, None, 5),
    ], key=str)


def test_active_task_per_key(spark):
    t0 = dt.datetime(2026, 9, 1, 9, 0)
    # Made-up timeline rows for two invented users.
    rows = [
        ("s1", "AB-1", "branch", t0, None, 1, "u1"),
        ("s2", "CD-2", "explicit", t0 + dt.timedelta(hours=1), None, 2, "u1"),
        ("s3", "EF-3", "file", t0 + dt.timedelta(hours=1), None, 3, "u1"),
        ("s4", "GH-4", "prompt", t0, t0 + dt.timedelta(hours=5), 4, "u2"),
        ("s4", "IJ-5", "explicit", t0 + dt.timedelta(hours=5), None, 5, "u2"),
    ]
    timeline = spark.createDataFrame(
        rows, "session_id string, task_id string, origin string, valid_from timestamp, valid_to timestamp, "
              "seq bigint, user string"
    )
    got = sorted(tuple(r) for r in TK.active_task(timeline, by=("user",)).collect())
    assert got == [("u1", "s3", "EF-3", "file", t0 + dt.timedelta(hours=1)),
                   ("u2", "s4", "IJ-5", "explicit", t0 + dt.timedelta(hours=5))]
    assert [tuple(r) for r in TK.active_task(timeline).collect()] == [
        ("s4", "IJ-5", "explicit", t0 + dt.timedelta(hours=5))]


def test_key_extraction_matches_python_rules_on_generated_text(spark):
    """Spark's regular expressions against Python's on made-up strings built from tricky fragments."""
    import random

    from usagelens.functions.tasks import first_word, trim_unicode

    fragments = ["PROJ-1", "PROJ-12", "\u00e9PAY-7", "feat_", "_CORE-3", "UTF-8", "ab-1x", "A-1", "ABCDEFGHIJK-1",
                 "#task ", "# TASK ", "task:", "Task :", "subtask: ", "tarefa: ", "TAREFA :", " ", "\t",
                 "\u00a0", "\u2003", "\ufeff", "\n", "x", "9", "-", "/", "CD-4", "cd-4", "ZZ-99x", "x1-2"]
    rng = random.Random(7)
    texts = ["".join(rng.choice(fragments) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", extract_task_id("t").alias("k"), extract_explicit_task("t").alias("e"),
        trim_unicode("t").alias("tr"), first_word(trim_unicode("t")).alias("w"),
    ).collect()
    for r in got:
        t = r["t"]
        trimmed = B.trim(t)
        assert r["k"] == B.task_key(t), t
        assert r["e"] == B.explicit_key(t), t
        assert r["tr"] == trimmed, t
        assert r["w"] == (B.regex.split(rf"{B.WS}+", trimmed)[0] if trimmed else None), t
