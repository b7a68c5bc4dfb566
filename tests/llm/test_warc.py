"""Archives give every page back."""

from __future__ import annotations

import gzip
import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import rows_of
from usagelens.llm.warc import GAP, RANGE, ranges, read_records, write_archives

LONG, OTHER = "<p>é" * 40, "x" * 99


def test_pages_come_back_whole(spark, tmp_path):
    html = [LONG, None, "", OTHER, OTHER, LONG, "\r\n\r\nWARC/1.1\r\n\x00" + LONG, LONG, "y" * 100, "y" * 100, "z" * 3_000_000]
    urls = ["http://a.example/é?q=1 2\r\nX: y", None, "", *["http://b.example/"] * 8]
    rows = [(100 - i, u, h, i) for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)
    folder = f"file://{tmp_path}/archives"
    index = write_archives(spark, pages, folder)
    got = {r["page_id"]: r for r in rows_of(read_records(index, folder))}
    assert got.keys() == {r[0] for r in rows}
    for page_id, url, text, _ in rows:
        payload, row = (text or "").encode(), got[page_id]
        first = min(p for p, _, h, _ in rows if (h or "").encode() == payload) if len(payload) >= 100 else page_id
        assert row["url"] == url
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["payload_bytes"] == len(payload)
        assert row["record_type"] == ("response" if first == page_id else "revisit")
        assert row["refers_to"] == (None if first == page_id else first)
        assert row["payload"] == (payload if first == page_id else None)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").iterdir())
    assert whole.count(b"\r\nWARC-Record-ID: ") == len(rows)


@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 3 * RANGE), st.integers(1, 2 * GAP)), max_size=30))
def test_ranges_cover_each_entry_once(entries):
    entries.sort()
    groups = list(ranges(entries))
    assert [n for g in groups for n in g] == list(range(len(entries)))
    assert all(len({entries[n][0] for n in g}) == 1 for g in groups)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(spark, pages, str(tmp_path)), str(tmp_path)).count() == 0


def test_every_payload_of_a_repeated_id_is_stored(spark, tmp_path):
    """Rows may share an id: of another payload nothing may be lost."""
    rows = [(1, None, LONG), (5, None, LONG), (5, None, "n" * 200), (5, None, "n" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = rows_of(read_records(write_archives(spark, pages, str(tmp_path)), str(tmp_path)))
    kept = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0, r["payload"] or b"") for r in got)
    new = (5, "response", 0, b"n" * 200)
    assert kept == [(1, "response", 0, LONG.encode()), new, new, (5, "revisit", 1, b"")]
