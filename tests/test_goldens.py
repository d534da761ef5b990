"""Hand-checked answers on a sixteen-line log built by the test.

The lines separate left from inner joins, the true top equipment from the
greatest code, the three group orders, and half-even from half-up rounding.
"""

from __future__ import annotations

import datetime as dt

import pytest

from faultscope.plans import profiles, reports

# Made-up log lines for the test, in the delivered layout.
LINES = [
    "[2020-01-01 00:00:00]\tERROR\tsensor[1]:\t(temperature\t310.25, vibration\t-120.50)",
    "[2020-01-03 08:15:00]\tERROR\tsensor[1]:\t(temperature\t0.00, vibration\t44.10)",
    "[2020-01-04 09:00:00]\tWARN\tsensor[2]:\t(temperature\t12.5, vibration\t+7.00)",
    "[2020-01-07 10:30:00]\tERROR\tsensor[3]:\t(temperature\t98.60, vibration\t15.75)",
    "[2020-01-08 11:45:00]\tERROR\tsensor[3]:\t(temperature\t-4.20, vibration\tn/a)",
    "[2020-01-10 12:00:00]\tERROR\tsensor[4]:\t(temperature\t401.00, vibration\t900.01)",
    "[2020-01-10 12:00:00]\tERROR\tsensor[4]:\t(temperature\t401.00, vibration\t900.01)",
    "[2020-01-15 13:20:00]\tERROR\tsensor[4]:",
    "[2020-01-31 23:59:59]\tERROR\tsensor[4]:\t(temperature\t77.70, vibration\t-3.30)",
    "[2020-01-20 14:00:00]\tERROR\tsensor[5]:\t(temperature\t55.55, vibration\t5.05)",
    "[2020-01-21 15:00:00]\tERROR\tsensor[7]:\t(temperature\t61.00, vibration\t6.10)",
    "[2020-01-22 16:00:00]\tERROR\tsensor[8]:\t(temperature\t62.00, vibration\t6.20)",
    "[2019-12-31 23:59:59]\tERROR\tsensor[6]:\t(temperature\t63.00, vibration\t6.30)",
    "[2020-02-01 00:00:00]\tERROR\tsensor[6]:\t(temperature\t64.00, vibration\t6.40)",
    "[2021-01-15 00:00:00]\tERROR\tsensor[6]:\t(temperature\t65.00, vibration\t6.50)",
    "[2020-01-32 10:00:00]\tERROR\tsensor[6]:\t(temperature\t66.00, vibration\t6.60)",
]
SHEET = [(1, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (99, 7)]
EQUIPMENT = [(1, "A100", "NORTH"), (2, "B200", "NORTH"), (3, "C300", "SOUTH"), (4, "Z900", "WEST"), (5, "ZZ99", "NORTH")]


def write_tables(spark, folder, lines=LINES, sheet=SHEET):
    arrived = dt.datetime(2021, 2, 1)
    log = [("fixture/failures-20210201.log", i + 1, line, arrived) for i, line in enumerate(lines)]
    spark.createDataFrame(log, "log_file string, line_no long, raw_line string, received_at timestamp").coalesce(1).write.parquet(
        f"{folder}/failure_log.parquet"
    )
    spark.createDataFrame([(s, e) for e, s in sheet], "sensor_id long, equipment_id long").coalesce(1).write.parquet(
        f"{folder}/equipment_sensors.parquet"
    )
    spark.createDataFrame(EQUIPMENT, "equipment_id long, code string, group_name string").coalesce(1).write.parquet(
        f"{folder}/equipment.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("goldens"))


def groups(df):
    return [(r.group_name, r.equipment_count, r.total_failures, r.avg_failures) for r in sorted(df.collect(), key=lambda r: r.position)]


def test_month_answers(spark, fixture_dir):
    counts = {r.equipment_id: r.failures for r in reports.failures_by_equipment_month(spark, fixture_dir).collect()}
    assert counts == {1: 3, 2: 2, 3: 4, 4: 1, None: 2}
    assert reports.total_failures_month(spark, fixture_dir).first().total_failures == 12
    assert [tuple(r) for r in reports.top_failing_equipment_month(spark, fixture_dir).collect()] == [(3, "C300", 4, 1)]
    assert reports.max_failed_code_month(spark, fixture_dir).first().fault_equipment == "Z900"
    assert groups(reports.avg_failures_by_group_month(spark, fixture_dir)) == [
        ("WEST", 1, 1, 1.0), ("SOUTH", 1, 4, 4.0), ("NORTH", 2, 5, 2.5)]
    by_avg = reports.avg_failures_by_group_month(spark, fixture_dir, order_by="avg_failures")
    assert [g[0] for g in groups(by_avg)] == ["WEST", "NORTH", "SOUTH"]
    assert [g[0] for g in groups(reports.groups_by_failing_equipment_count(spark, fixture_dir))] == ["SOUTH", "WEST", "NORTH"]


def test_profile_and_summary(spark, fixture_dir):
    profile = [tuple(r) for r in sorted(profiles.missing_value_profile(spark, fixture_dir).collect(), key=lambda r: r.position)]
    assert profile == [
        ("vibration", 0, 2, 12.5, 2, 12.5, "double", 1),
        ("log_ts", 0, 1, 6.2, 1, 6.2, "timestamp_ntz", 2),
        ("temperature", 1, 1, 6.2, 2, 12.5, "double", 3),
    ]
    summary = {r.table_name: (r.column_count, r.row_count, r.columns_with_missing) for r in profiles.table_summary(spark, fixture_dir).collect()}
    assert summary == {"failures": (4, 16, 3), "equipment_sensors": (2, 7, 0)}
    assert profiles.sensor_sheet_missing_profile(spark, fixture_dir).count() == 0


def test_empty_month(spark, fixture_dir):
    assert reports.total_failures_month(spark, fixture_dir, 2020, 3).first().total_failures is None
    assert reports.max_failed_code_month(spark, fixture_dir, 2020, 3).first().fault_equipment is None
    assert reports.top_failing_equipment_month(spark, fixture_dir, 2020, 3).count() == 0
    assert reports.avg_failures_by_group_month(spark, fixture_dir, 2020, 3).count() == 0


def test_duplicate_sensor_row(spark, tmp_path):
    folder = write_tables(spark, tmp_path, sheet=SHEET + [(2, 4)])
    assert reports.total_failures_month(spark, folder).first().total_failures == 16
    assert [tuple(r) for r in reports.top_failing_equipment_month(spark, folder).collect()] == [(2, "B200", 6, 1)]
    north = [g for g in groups(reports.avg_failures_by_group_month(spark, folder)) if g[0] == "NORTH"]
    assert north == [("NORTH", 2, 9, 4.5)]


def test_tie_goes_to_smaller_code(spark, tmp_path):
    folder = write_tables(spark, tmp_path, lines=LINES[:8] + LINES[9:])
    assert [tuple(r) for r in reports.top_failing_equipment_month(spark, folder).collect()] == [(1, "A100", 3, 1)]
