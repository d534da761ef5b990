"""Sheets with differing headers, table declarations and clock times in zones with clock changes."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from faultscope.functions import epoch_micros_ntz
from faultscope.sources.sensors import MissingColumnError, read_sensor_csv, scan_sensor_sheet


def test_sheets_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("equipment_id;sensor_id\n5;100\n")
    (tmp_path / "b.csv").write_text(" sensor_id ; equipment_id;note\n200;6;x\n300;;y\n")
    rows = scan_sensor_sheet(read_sensor_csv(spark, str(tmp_path))).collect()
    assert {tuple(r) for r in rows} == {(5, 100), (6, 200), (None, 300)}
    (tmp_path / "c.csv").write_text("sensor_id;other\n1;2\n")
    with pytest.raises(MissingColumnError):
        read_sensor_csv(spark, str(tmp_path))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_epoch_micros_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for text, seconds in {"2020-03-29 02:30:00": 1585449000, "2020-03-08 02:30:00": 1583634600, "1969-12-31 23:59:59.5": -0.5}.items():
            row = spark.range(1).select(F.lit(text).cast("timestamp_ntz").alias("ts")).select(epoch_micros_ntz("ts").alias("us")).first()
            assert row.us == int(seconds * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
