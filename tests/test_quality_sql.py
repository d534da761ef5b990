"""The data-quality reports agree with their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import quality as q

CASES = [
    (q.unknown_equipment_assignments, q.UNKNOWN_EQUIPMENT_ASSIGNMENTS_SQL),
    (q.duplicate_log_lines, q.DUPLICATE_LOG_LINES_SQL),
    (q.redelivered_log_rows, q.REDELIVERED_LOG_ROWS_SQL),
    (q.late_arriving_lines, q.LATE_ARRIVING_LINES_SQL),
    (q.join_coverage_by_month, q.JOIN_COVERAGE_BY_MONTH_SQL),
    (q.log_file_inventory, q.LOG_FILE_INVENTORY_SQL),
    (q.unparseable_field_counts, q.UNPARSEABLE_FIELD_COUNTS_SQL),
    (q.quarantine_bad_log_lines, q.QUARANTINE_BAD_LOG_LINES_SQL),
    (q.validate_equipment_records, q.VALIDATE_EQUIPMENT_RECORDS_SQL),
    (q.duplicate_sensor_assignments, q.DUPLICATE_SENSOR_ASSIGNMENTS_SQL),
    (q.orphan_sensor_failures, q.ORPHAN_SENSOR_FAILURES_SQL),
    (q.collector_delivery_health, q.COLLECTOR_DELIVERY_HEALTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_quality_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
