"""The month reports agree with their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import reports as r

CASES = [
    (r.enriched_failures, r.ENRICHED_FAILURES_SQL),
    (r.matched_failures, r.MATCHED_FAILURES_SQL),
    (r.failures_by_equipment_month, r.FAILURES_BY_EQUIPMENT_MONTH_SQL),
    (r.failures_by_equipment_code_month, r.FAILURES_BY_EQUIPMENT_CODE_MONTH_SQL),
    (r.total_failures_month, r.TOTAL_FAILURES_MONTH_SQL),
    (r.top_failing_equipment_month, r.TOP_FAILING_EQUIPMENT_MONTH_SQL),
    (r.max_failed_code_month, r.MAX_FAILED_CODE_MONTH_SQL),
    (r.avg_failures_by_group_month, r.AVG_FAILURES_BY_GROUP_MONTH_SQL),
    (r.groups_by_failing_equipment_count, r.GROUPS_BY_FAILING_EQUIPMENT_COUNT_SQL),
    (r.monthly_totals_all_months, r.MONTHLY_TOTALS_ALL_MONTHS_SQL),
    (r.top_equipment_each_month, r.TOP_EQUIPMENT_EACH_MONTH_SQL),
    (r.group_averages_all_months, r.GROUP_AVERAGES_ALL_MONTHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
