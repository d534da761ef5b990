"""Episodes, clusters and outliers agree with their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same

from faultscope.operators.sessions import gap_episodes
from faultscope.plans import patterns as p

CASES = [
    (p.failure_episodes, p.FAILURE_EPISODES_SQL),
    (p.equipment_sensor_clusters, p.EQUIPMENT_SENSOR_CLUSTERS_SQL),
    (p.reading_zscore_outliers, p.READING_ZSCORE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_pattern_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_episodes_do_not_depend_on_bucket_size(spark):
    base = dt.datetime(2020, 1, 1, 23, 55)
    minutes = [0, 5, 15, 15, 25, 36, 46, 56, 66, 200, 209, 219, 229.5, 300]
    rows = [(1, base + dt.timedelta(minutes=m)) for m in minutes] + [(2, base + dt.timedelta(minutes=m)) for m in (0, 10, 20)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    expected = None
    for bucket in (60, 600, 3600, 86400):
        got = sorted(tuple(r) for r in gap_episodes(df, "k", "ts", gap_seconds=600, bucket_seconds=bucket).collect())
        expected = expected or got
        assert got == expected
    assert [(k, n) for k, _, _, n in expected] == [(1, 5), (1, 4), (1, 3), (1, 1), (1, 1), (2, 3)]


def test_components_follow_long_chains(spark):
    from faultscope.operators.graph import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    out = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(out[i] == 1 for i in range(1, 41))
    assert out[100] == 100 and out[101] == 100
