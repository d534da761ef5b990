"""Reading raw files: log text, the delimited sensor sheet and the equipment JSON array."""

from __future__ import annotations

import json

import pytest

from faultscope.operators.cleaning import clean_failure_log
from faultscope.sources.equipment import MissingKeyError, read_equipment_json, require_equipment_keys, scan_equipment_records
from faultscope.sources.log import read_log_files, scan_log_fields, scrub_log_characters
from faultscope.sources.sensors import MissingColumnError, read_sensor_csv, scan_sensor_sheet

# Made-up log lines for the test, in the delivered layout (tab-separated).
LOG_LINES = [
    "[2020-01-01 00:00:00]\tERROR\tsensor[1]:\t(temperature\t310.25, vibration\t-120.50)",
    "[2020-01-03 08:15:00]\tERROR\tsensor[00000001]:\t(temperature\t0.00, vibration\t44.10)\r",
    "[2020-01-04 09:00:00]\tWARN\tSensor[2]:\t(temperature\t12.5, vibration\t+7.00)",
    "   ",
    "[2020-01-08 11:45:00]\terror\tsensor[3]:\t(temperature\t-4.20, vibration\tn/a)",
    "[2020-01-15 13:20:00]\tERROR\tsensor[4]:",
    "[2020-01-32 10:00:00]\tERROR\tsensor[]:\t(température\tNaN, vibration\t1e2)\tack=pending",
    "[2020-01-07T10:30:00.123]\tCRITICAL\tsensor[5]:\t(temperature\t, vibration\t+-16.48)",
    "[unknown]\tERROR\tsensor[6]:\t(temperature\t1., vibration\t.5)",
    "",
]


@pytest.fixture()
def log_dir(tmp_path):
    folder = tmp_path / "edge0001"
    folder.mkdir()
    (folder / "failures-20200116.log").write_text("\n".join(LOG_LINES) + "\n", encoding="utf-8")
    return str(tmp_path)


def test_log_files_read_by_line(spark, log_dir):
    lines = read_log_files(spark, f"{log_dir}/*/*.log").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(LOG_LINES) + 1))
    assert [r.raw_line for r in lines] == LOG_LINES
    assert all(r.log_file.endswith("edge0001/failures-20200116.log") for r in lines)


def test_fields_scrub_and_clean(spark, log_dir):
    log = read_log_files(spark, f"{log_dir}/*/*.log")
    fields = {r.line_no: r for r in scan_log_fields(log).collect()}
    assert sorted(fields) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert fields[6].temperature is None and fields[6].sensor == "sensor[4]:"
    assert fields[2].vibration == "44.10)"
    scrubbed = {r.line_no: r for r in scrub_log_characters(log).collect()}
    assert (scrubbed[1].log_date, scrubbed[1].level, scrubbed[1].sensor, scrubbed[1].label) == ("2020-01-01000000", "", "1", "")
    assert (scrubbed[1].temperature, scrubbed[1].vibration) == ("31025", "-12050")
    clean = {r.line_no: r for r in clean_failure_log(log).collect()}
    first = clean[1]
    assert (str(first.log_ts), first.sensor_id, first.temperature, first.vibration, first.year_month) == (
        "2020-01-01 00:00:00", 1, 310.25, -120.5, 202001)
    assert clean[2].sensor_id == 1 and clean[2].temperature == 0.0
    assert clean[3].sensor_id == 2 and clean[3].vibration == 7.0
    assert clean[5].vibration is None
    assert clean[6].temperature is None and clean[6].vibration is None
    assert clean[7].log_ts is None and clean[7].year_month is None and clean[7].sensor_id is None
    assert clean[7].temperature is None and clean[7].vibration == 100.0
    assert clean[8].log_ts is None and clean[8].temperature is None and clean[8].vibration == -16.48
    assert clean[9].log_ts is None and clean[9].temperature == 1.0 and clean[9].vibration == 0.5


def test_parsing_ignores_session_time_zone(spark, log_dir):
    log = read_log_files(spark, f"{log_dir}/*/*.log")
    before = sorted((r.line_no, r.log_ts) for r in clean_failure_log(log).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted((r.line_no, r.log_ts) for r in clean_failure_log(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_sensor_sheet_by_header_name(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(" sensor_id ;extra; equipment _id\r\n7;x;3\r\n8;y; 4 \r\n9;z;abc\r\n", encoding="utf-8")
    rows = sorted((tuple(r) for r in scan_sensor_sheet(read_sensor_csv(spark, str(path))).collect()), key=lambda r: r[1])
    assert rows == [(3, 7), (4, 8), (None, 9)]
    bad = tmp_path / "bad.csv"
    bad.write_text("sensor;equipment_id\r\n1;2\r\n", encoding="utf-8")
    with pytest.raises(MissingColumnError):
        scan_sensor_sheet(read_sensor_csv(spark, str(bad)))


def test_equipment_json_array(spark, tmp_path):
    records = [
        {"equipment_id": 1, "code": "0A1B2C3D", "group_name": "NORTH", "other": 5},
        {"equipment_id": 2, "code": "12345678 ", "group_name": "south"},
    ]
    path = tmp_path / "equipment.json"
    path.write_text(json.dumps(records, indent=2).replace("\n", "\r\n"), encoding="utf-8")
    rows = sorted(tuple(r) for r in scan_equipment_records(read_equipment_json(spark, str(path))).collect())
    assert rows == [(1, "0A1B2C3D", "NORTH"), (2, "12345678 ", "south")]
    path.write_text(json.dumps(records + [{"equipment_id": 3, "code": "X"}]), encoding="utf-8")
    with pytest.raises(MissingKeyError):
        require_equipment_keys(scan_equipment_records(read_equipment_json(spark, str(path))))


def test_positional_tsv_reader(spark, log_dir):
    from faultscope.sources.log import read_log_tsv

    rows = read_log_tsv(spark, f"{log_dir}/*/*.log").collect()
    # Blank and space-only lines are skipped by the reader; quotes do not group tabs.
    assert len(rows) == len([line for line in LOG_LINES if line.strip()])
    short = [r for r in rows if r.sensor == "sensor[4]:"][0]
    assert short.label is None and short.temperature is None
    extra = [r for r in rows if r.sensor == "sensor[]:"][0]
    assert extra.vibration == "1e2)"


def test_drop_and_rename_reject_unknown_columns(spark):
    from faultscope.operators.columns import drop_columns, rename_columns

    df = spark.createDataFrame([(1, 2, 3)], "log_date int, ERROR int, sensor_id int")
    assert drop_columns(df, "ERROR").columns == ["log_date", "sensor_id"]
    assert rename_columns(df, {"ERROR": "level"}).columns == ["log_date", "level", "sensor_id"]
    with pytest.raises(KeyError):
        drop_columns(df, "to_drop_column")
    with pytest.raises(KeyError):
        rename_columns(df, {"missing": "x"})
