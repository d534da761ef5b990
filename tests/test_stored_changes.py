"""Stored tables that change as a whole: merged files, synchronised lists, summaries per month."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from helpers import duckdb_rows
from pyspark.sql import types as T

from faultscope.operators import summaries
from faultscope.plans import readings
from faultscope.plans.common_sql import with_cleaned


def fresh(tmp_path) -> str:
    return str(tmp_path / f"store-{uuid.uuid4().hex[:8]}")


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


class Stopped(Exception):
    """Stands for a run that ends half-way."""


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("kind", T.StringType())])


SPAN_VALUES_SQL = with_cleaned("""
SELECT year_month, count(*) AS lines, list(DISTINCT sensor_id) FILTER (sensor_id IS NOT NULL) AS sensors,
       list(temperature) FILTER (temperature IS NOT NULL) AS temperatures
FROM clean WHERE log_ts IS NOT NULL GROUP BY year_month
""")


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("months", [1, 3, 14])
def test_stored_summaries_stay_within_their_error(spark, request, folder, months):
    data_dir = request.getfixturevalue(folder)
    exact = {r[0]: r[1:] for r in duckdb_rows(data_dir, SPAN_VALUES_SQL)[1]}
    got = {r.year_month: r for r in readings.stored_reading_summaries(spark, data_dir, months).collect()}
    assert set(got) == set(exact)

    def number(ym: int) -> int:
        return ym // 100 * 12 + ym % 100

    for ym, r in got.items():
        span = [v for other, v in exact.items() if 0 <= number(ym) - number(other) < months]
        sensors = len({s for v in span for s in v[1] or []})
        values = sorted(t for v in span for t in v[2] or [])
        assert r.lines == sum(v[0] for v in span) and r.readings == len(values)
        assert abs(r.sensors - sensors) <= math.ceil(0.05 * sensors)
        for name, q in summaries.QUANTILES.items():
            if not values:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert min(abs(k - math.ceil(q * len(values))) for k in ranks) <= math.ceil(0.01 * len(values))
