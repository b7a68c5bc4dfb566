"""Costly steps over transcripts run once, however many later steps use their rows.

All lines are made up for the tests.
"""

from __future__ import annotations

import os

from tests.conftest import data_root
from usagelens.operators import transcripts as TR
from usagelens.plans import ingest as PI
from usagelens.session import configure
from usagelens.sources.transcripts import transcript_files

LINES = "transcript_id string, line_no long, line string, hook_session_id string, collected_at timestamp"


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_parsed_once(spark, tmp_path):
    configure(spark)
    spark.createDataFrame([("a", 0, "{}", None, None)], LINES).write.parquet(str(tmp_path / "lines"))
    assert plan(TR.line_fields(spark.read.parquet(str(tmp_path / "lines")))).count("parseJson") == 1


def test_new_events_are_built_once(spark):
    found = plan(PI.new_events_job(spark, os.path.join(data_root(), "sf0.001")))
    assert "Window" not in found and "Generate" not in found


def test_many_files_need_no_more_tasks_than_cores(spark, tmp_path):
    for n in range(300):
        (tmp_path / f"{n}.jsonl").write_text("{}\n")
    files = transcript_files(spark, str(tmp_path))
    assert files.count() == 300
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
