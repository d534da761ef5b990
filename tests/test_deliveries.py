"""Delivery checks, repaired equipment data, stored reports, and the whole job from raw files."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from faultscope.plans import deliveries, repairs
from faultscope.plans.inputs import Inputs
from faultscope.sinks.storage import read_table
from faultscope.sources.log import distinct_lines
from faultscope.sources.tables import read_equipment_rows, read_failure_log, read_sensor_rows


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_gaps_between_files(spark, tmp_path):
    names = ["a/failures-20200228.log", "a/failures-20200302.log", "a/failures-20200303.log", "a/failures-20200306.log",
             "failures-20200101.log", "failures-20200103.log", "b/c/failures-20200101.log", "b/c/failures-20200230.log",
             "a/failures-20200110.log.gz", "a/old-failures-20200110.log"]
    rows = [(n, 1, "", None) for n in names * 2]
    spark.createDataFrame(rows, "log_file string, line_no long, raw_line string, received_at timestamp").write.parquet(f"{tmp_path}/failure_log.parquet")
    got = {(r.collector, str(r.first_missing), str(r.last_missing), r.missing_days) for r in deliveries.missing_log_files(spark, str(tmp_path)).collect()}
    assert got == {("a", "2020-02-29", "2020-03-01", 2), ("a", "2020-03-04", "2020-03-05", 2), ("", "2020-01-02", "2020-01-02", 1)}


def test_repairs_set_every_other_row_aside(spark, odd_dir, tmp_path):
    location = str(tmp_path / "store")
    repairs.repair_equipment_data(spark, odd_dir, location)
    inp = Inputs(spark, odd_dir)
    for name, key, rows in (("equipment_sensors", "sensor_id", inp.sensors), ("equipment", "equipment_id", inp.equipment)):
        kept, aside = read_table(spark, location, name), read_table(spark, location, name + repairs.SET_ASIDE)
        assert kept.count() == kept.select(key).distinct().count() > 0
        assert kept.join(aside, key).count() == 0
        assert rows_of(rows.distinct().select(*kept.columns)) == rows_of(kept.unionByName(aside).distinct())
        assert aside.count() == rows.join(aside.select(key).distinct(), key).count() > 0


def write_raw_files(spark, data_dir: str, folder: Path) -> tuple[str, str, str]:
    """The delivered tables as the files they come from."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in distinct_lines(read_failure_log(spark, data_dir), "raw_line").collect():
        by_file.setdefault(r.log_file.replace("/", "-"), []).append((r.line_no, r.raw_line))
    (folder / "logs").mkdir(parents=True)
    for name, lines in by_file.items():
        numbered = dict(lines)
        text = "\n".join(numbered.get(i, "") for i in range(1, max(numbered) + 1))
        (folder / "logs" / name).write_bytes((text + "\n").encode())
    sheet = "\n".join(["equipment_id ; sensor_id", *[f"{'' if e is None else e};{s}" for e, s in read_sensor_rows(spark, data_dir).select("equipment_id", "sensor_id").collect()]])
    (folder / "sheet.csv").write_text(sheet)
    records = [{k: v for k, v in r.asDict().items() if v is not None} for r in read_equipment_rows(spark, data_dir).collect()]
    (folder / "equipment.json").write_text(json.dumps(records, indent=1, ensure_ascii=False), encoding="utf-8")
    return str(folder / "logs"), str(folder / "sheet.csv"), str(folder / "equipment.json")
