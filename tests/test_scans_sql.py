"""The scans and the cleaning agree with their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import scans as s

CASES = [
    (s.clean_failure_log, s.CLEAN_FAILURE_LOG_SQL),
    (s.scan_log_fields, s.SCAN_LOG_FIELDS_SQL),
    (s.scrub_log_characters, s.SCRUB_LOG_CHARACTERS_SQL),
    (s.scan_sensor_csv, s.SCAN_SENSOR_CSV_SQL),
    (s.scan_equipment_json, s.SCAN_EQUIPMENT_JSON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_scan_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
