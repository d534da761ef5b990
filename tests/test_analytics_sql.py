"""The failure analytics agree with their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import analytics as a

CASES = [
    (a.failures_by_group_month, a.FAILURES_BY_GROUP_MONTH_SQL),
    (a.daily_failures_by_equipment, a.DAILY_FAILURES_BY_EQUIPMENT_SQL),
    (a.rolling_7day_failures_by_equipment, a.ROLLING_7DAY_FAILURES_BY_EQUIPMENT_SQL),
    (a.group_month_over_month_change, a.GROUP_MONTH_OVER_MONTH_CHANGE_SQL),
    (a.equipment_without_failures_month, a.EQUIPMENT_WITHOUT_FAILURES_MONTH_SQL),
    (a.sensor_failure_counts_all_sensors, a.SENSOR_FAILURE_COUNTS_ALL_SENSORS_SQL),
    (a.failure_rollup_group_equipment, a.FAILURE_ROLLUP_GROUP_EQUIPMENT_SQL),
    (a.failures_by_level_month, a.FAILURES_BY_LEVEL_MONTH_SQL),
    (a.reading_stats_by_group_month, a.READING_STATS_BY_GROUP_MONTH_SQL),
    (a.top_sensors_overall, a.TOP_SENSORS_OVERALL_SQL),
    (a.mean_time_between_failures, a.MEAN_TIME_BETWEEN_FAILURES_SQL),
    (a.hourly_failure_profile, a.HOURLY_FAILURE_PROFILE_SQL),
    (a.equipment_share_of_group, a.EQUIPMENT_SHARE_OF_GROUP_SQL),
    (a.pareto_equipment, a.PARETO_EQUIPMENT_SQL),
    (a.repeat_failure_sensors, a.REPEAT_FAILURE_SENSORS_SQL),
    (a.sensor_temperature_drift, a.SENSOR_TEMPERATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_analytics_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
