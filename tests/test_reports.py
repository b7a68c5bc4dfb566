"""Every report job against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, frame_rows, spark_rows
from usagelens.plans import reports as P

CASES = [
    (P.query_usage_job, P.DAILY_EVENT_COUNTS_SQL, True),
    (P.query_usage_by_user_job, P.EVENTS_PER_USER_30D_SQL, True),
    (P.top_tools_job, P.TOP_TEN_TOOLS_SQL, True),
    (P.sessions_summary_job, P.RECENT_SESSIONS_SQL, True),
    (P.token_usage_job, P.DAILY_TOKENS_SQL, True),
    (P.token_usage_by_model_job, P.MODEL_TOKENS_30D_SQL, False),
    (P.token_usage_by_source_job, P.SOURCE_TOKENS_SQL, False),
    (P.token_usage_by_task_job, P.TASK_TOKENS_SQL, False),
    (P.token_usage_by_user_job, P.USER_TOKENS_7D_SQL, False),
    (P.latency_stats_job, P.DAILY_LATENCY_SQL, True),
    (P.latency_stats_by_model_job, P.MODEL_LATENCY_SQL, False),
    (P.tool_stats_top_job, P.TOP_FIFTEEN_TOOLS_SQL, True),
    (P.tool_stats_summary_job, P.TOOL_SUMMARY_SQL, False),
    (P.stop_reasons_job, P.STOP_REASONS_SQL, True),
    (P.productivity_job, P.DAILY_PRODUCTIVITY_SQL, True),
    (P.productivity_by_user_job, P.USER_PRODUCTIVITY_SQL, False),
    (P.by_task_job, P.COSTLIEST_TASKS_SQL, True),
    (P.untracked_usage_job, P.UNTRACKED_MESSAGES_SQL, False),
    (P.task_effort_job, P.EFFORT_REPLY_SQL, False),
    (P.tokens_reconciliation_job, P.TOKEN_GAP_SQL, False),
    (P.rank_percentiles_job, P.USER_OUTPUT_PERCENTILES_SQL, False),
    (P.task_summary_job, P.TASK_TOTALS_SQL, False),
    (P.task_by_model_job, P.TASK_MODELS_SQL, False),
    (P.task_top_tools_job, P.TASK_TOOLS_SQL, False),
    (P.task_latency_job, P.TASK_LATENCY_SQL, False),
    (P.filter_events_job, P.SELF_BILLING_MESSAGES_SQL, False),
    (P.filter_period_job, P.SEVEN_DAY_PERIOD_SQL, False),
    (P.read_events_job, P.ALL_EVENTS_SQL, False),
    (P.token_usage_by_project_job, P.PROJECT_TOKENS_SQL, False),
    (P.query_usage_by_event_job, P.EVENTS_PER_KIND_SQL, True),
    (P.cost_by_model_per_day_job, P.DAILY_MODEL_COST_SQL, True),
    (P.tool_errors_by_day_job, P.DAILY_TOOL_ERRORS_SQL, True),
    (P.sessions_by_day_job, P.DAILY_SESSIONS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_report_matches_sql(spark, job, sql, ordered, scale):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), "odd" if scale == "odd" else f"sf{scale}")
    actual = spark_rows(job(spark, folder))
    expected = frame_rows(duck(folder).execute(sql).fetchdf())
    assert_same_rows(actual, expected, ordered=ordered)
