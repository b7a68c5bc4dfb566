"""Transcript files that grow between runs give the events of the whole files.

All lines are made up for the tests.
"""

from __future__ import annotations

import json

from tests.conftest import assert_same_rows, spark_rows
from usagelens.plans.ingest import INGEST_NOW, tail_transcript_files_job, tailed_events
from usagelens.operators import transcripts as TR
from usagelens.schema import EVENT_COLUMNS
from usagelens.session import configure
from usagelens.sources import transcripts as source
from usagelens.sources.event_table import EventTable
from usagelens.sources.transcripts import read_lines_from, read_transcript_files, transcript_files


def line(n, **more):
    message = {"role": "assistant", "usage": {"input_tokens": n}}
    return json.dumps({"uuid": f"é{n}", "timestamp": f"2026-09-01T10:00:{n:02}Z", "message": message} | more, ensure_ascii=False)


def test_cuts_inside_lines_and_characters(spark, tmp_path):
    configure(spark)
    texts = {
        "a/one.jsonl": "\n".join([*(line(n) for n in range(9)), "", "junk", line(9), line(3, uuid=None), ""]).encode(),
        "two.jsonl": "\n".join([line(n) for n in range(20, 25)]).encode(),  # its last line has no end yet
    }
    table = EventTable(spark, str(tmp_path / "events"))
    for part in (1, 2, 3, 3):
        for name, text in texts.items():
            (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
            cut = text.index("é5".encode()) + 1 if (part, name) == (2, "a/one.jsonl") else len(text) * part // 3
            (tmp_path / "files" / name).write_bytes(text[:cut])
        last = tail_transcript_files_job(spark, str(tmp_path / "files"), table)
    assert last.count() == 0
    found = tailed_events(table)
    assert {r.run for r in found.collect()} == {1, 2, 3}
    (tmp_path / "files" / "two.jsonl").write_bytes(texts["two.jsonl"][: texts["two.jsonl"].rindex(b"\n") + 1])
    whole = TR.transcript_events(TR.line_facts(read_transcript_files(spark, str(tmp_path / "files"))))
    assert_same_rows(spark_rows(found.select(*EVENT_COLUMNS)), spark_rows(whole.select(*EVENT_COLUMNS)))

    (tmp_path / "files" / "two.jsonl").write_text(line(30) + "\n")  # begun anew, and shorter
    again = tail_transcript_files_job(spark, str(tmp_path / "files"), table, INGEST_NOW).collect()
    assert [(r.ext_id, json.loads(r.meta)["latency_ms"]) for r in again] == [("é30", None)]


def test_slices_share_out_all_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "SLICE_BYTES", 7)
    text = b"a\n\nlonger than a slice\nb\n1234567\n123456\nno end"
    (tmp_path / "x.jsonl").write_bytes(text)
    for start in (0, 3, 23):
        files = transcript_files(spark, str(tmp_path)).selectExpr("transcript_id", "length", f"{start}L start")
        rows = sorted((r.line_no, r.line, r.position) for r in read_lines_from(files).collect())
        assert [r[1].encode() for r in rows] == text[start:].split(b"\n")[:-1]
        assert all(text[at:end] == t.encode() + b"\n" for at, t, end in rows)
