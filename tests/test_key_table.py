"""Appends through the key table store the same rows, and read only the buckets they need.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from usagelens.schema import EVENT_SCHEMA
from usagelens.session import configure
from usagelens.sources.event_table import EventTable

NOW = "2026-09-02T00:00:00Z"


def event(key, session="s"):
    row = {"ts": dt.datetime(2026, 9, 1), "source": "cursor", "event": "stop", "session_id": session, "user": "u", "meta": "{}"}
    return row | dict.fromkeys(["tokens_in", "tokens_out", "cache_read", "cache_write"], 0) | {"ext_id": key}


def batch(spark, keys, session="s"):
    return spark.createDataFrame([event(k, session) for k in keys], EVENT_SCHEMA)


def keys(df):
    return sorted(str(r.ext_id) for r in df.collect())


@pytest.fixture()
def table(spark, tmp_path):
    configure(spark)
    batch(spark, [str(n) for n in range(200)]).write.parquet(str(tmp_path / "base"))
    return EventTable(spark, str(tmp_path / "events"), base=str(tmp_path / "base"), key_buckets=16)


def test_indexed_appends_write_the_same_rows(spark, table):
    table.index_keys()
    assert keys(table.append(batch(spark, ["7", "a", "a", None]), NOW, "one")) == ["None", "a"]
    assert keys(table.append(batch(spark, ["a", "b", "9"]), NOW, "two")) == ["b"]
    table.index_keys()
    table.index_keys()
    assert keys(table.append(batch(spark, ["a", "b", "c", "10"]), NOW, "three")) == ["c"]
    assert keys(table.append(batch(spark, ["a", "b", "d", "10"]), NOW, "three")) == ["d"]  # a retry takes the batch's place
    table.compact()
    assert keys(table.append(batch(spark, ["a", "d", "11", "e"]), NOW, "four")) == ["e"]
    assert table.read().count() == 200 + 5


def test_an_append_reads_the_buckets_of_its_keys_only(spark, table):
    table.index_keys()
    one = batch(spark, ["7"])
    layers, held = table._layers(None)
    stored = table._stored_keys(one, None, "x", layers, held)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0] and "/base" not in plan
    files = {r.file for r in stored.select(F.input_file_name().alias("file")).collect()}
    assert len(files) == 1 and "/keys-16/" in files.pop()


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_the_earliest_copy_stays_whatever_lands_first(spark, table, order):
    """One key in three files, and one that the base holds already."""
    if order[0] == 1:
        table.index_keys()
    for n in order:
        rows = batch(spark, ["k", "5", f"own{n}"], session=f"file {n}").selectExpr("*", f"struct('file {n}' f, -1L n) _order")
        for _ in range(2):
            table.append(rows, NOW, f"batch {n}", earliest=True)
    found = {r.ext_id: r.session_id for r in table.appended().collect()}
    assert found == {"k": "file 0", "own0": "file 0", "own1": "file 1", "own2": "file 2"}
    assert table.appended().count() == 4 and table.read().count() == 204
    table.compact()
    assert table.read().count() == 204
