"""The command-line runner passes a caller's choices to the reports."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, spark_rows
from usagelens.__main__ import main
from usagelens.operators import reports as R
from usagelens.plans import reports as P

NOON = "2026-11-02T12:00:00Z"


def test_runner_takes_period_grouping_and_source(spark, tables_dir, tmp_path):
    out = f"{tmp_path}/report"
    choices = ["group_by=model", "period=30d", "source=cursor", f"as_of={NOON}"]
    main(["token_usage", tables_dir, "--out", out, *[part for c in choices for part in ("--set", c)]])
    expected = R.token_usage(P.events(spark, tables_dir), "model", "cursor", "30d", NOON)
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(expected))


def test_unknown_choices_are_refused(spark, tables_dir):
    with pytest.raises(ValueError, match="takes"):
        P.chosen_report(spark, tables_dir, "top_tools", {"colour": "red"})
    assert P.chosen_report(spark, tables_dir, "top_tools", {"limit": "3", "period": "all"}).count() == 3
