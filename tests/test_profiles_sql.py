"""The profiles agree with their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import profiles as p

CASES = [
    (p.zero_missing_counts, p.ZERO_MISSING_COUNTS_SQL),
    (p.missing_value_profile, p.MISSING_VALUE_PROFILE_SQL),
    (p.sensor_sheet_missing_profile, p.SENSOR_SHEET_MISSING_PROFILE_SQL),
    (p.table_summary, p.TABLE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_profile_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
