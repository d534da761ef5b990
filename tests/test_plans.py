"""Physical plans: no Python evaluation, pruned scans, counts aggregated before the join."""

from __future__ import annotations

import pytest

from faultscope.plans import analytics, models, patterns, profiles, quality, reports, scans

PLANS = [
    scans.clean_failure_log,
    reports.total_failures_month,
    reports.top_failing_equipment_month,
    reports.avg_failures_by_group_month,
    reports.group_averages_all_months,
    profiles.missing_value_profile,
    analytics.reading_stats_by_group_month,
    analytics.pareto_equipment,
    patterns.failure_episodes,
    quality.quarantine_bad_log_lines,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANS, ids=[q.__name__ for q in PLANS])
def test_no_python_evaluation(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_month_counts_read_only_needed_columns(spark, sf_small):
    text = plan_text(reports.total_failures_month(spark, sf_small))
    scan = [line for line in text.splitlines() if "failure_log.parquet" in line][0]
    assert "received_at" not in scan.split("ReadSchema:")[1]


def test_counts_are_aggregated_before_the_join(spark, sf_small):
    text = plan_text(reports.avg_failures_by_group_month(spark, sf_small))
    join_at = min(i for i, line in enumerate(text.splitlines()) if "Join" in line)
    below = "\n".join(text.splitlines()[join_at:])
    assert "partial_count" in below


ONE_SCAN = [
    patterns.failure_episodes,
    patterns.reading_zscore_outliers,
    quality.log_file_inventory,
    quality.redelivered_log_rows,
    analytics.pareto_equipment,
    analytics.equipment_share_of_group,
]


@pytest.mark.parametrize("query", ONE_SCAN, ids=[q.__name__ for q in ONE_SCAN])
def test_the_log_is_read_once(spark, sf_small, query):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows shared shuffles before it runs
    try:
        text = plan_text(query(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert text.count("failure_log.parquet") == 1


def test_clusters_are_joined_to_their_centres_in_place(spark, sf_small):
    text = plan_text(models.reading_kmeans_clusters(spark, sf_small))
    assert "FileScan parquet" in text and "ExistingRDD" not in text and "SortMergeJoin" not in text
