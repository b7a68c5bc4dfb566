"""Readers of landed transcript files, the event table and file streams."""

from __future__ import annotations

import json

from usagelens.sources.transcripts import read_transcript_files


def test_transcript_files_keep_line_order_across_splits(spark, tmp_path):
    root = tmp_path / "projects"
    (root / "a").mkdir(parents=True)
    # Made-up transcript lines: numbered records, a blank line and junk between them.
    lines = []
    for i in range(3000):
        if i % 500 == 7:
            lines.append("")
        elif i % 700 == 3:
            lines.append("{not json")
        else:
            lines.append(json.dumps({"n": i, "pad": "x" * 40}))
    (root / "a" / "s1.jsonl").write_text("\n".join(lines) + "\n")
    (root / "a" / "s2.jsonl").write_text(json.dumps({"n": 0}) + "\n" + json.dumps({"n": 1}) + "\n")
    (root / "a" / "notes.txt").write_text("not a transcript\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_transcript_files(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r["transcript_id"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    assert set(by_file) == {"s1.jsonl", "s2.jsonl"}
    s1 = sorted(by_file["s1.jsonl"])
    assert [n for n, _ in s1] == list(range(3000))
    assert [line for _, line in s1] == lines
    assert sorted(by_file["s2.jsonl"]) == [(0, '{"n": 0}'), (1, '{"n": 1}')]


def test_missing_transcript_folder_gives_no_rows(spark, tmp_path):
    assert read_transcript_files(spark, str(tmp_path / "absent")).count() == 0
