"""Approximate summaries within their stated error; models checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import duckdb_rows

from faultscope.plans import approximate as ap
from faultscope.plans import models as mo
from faultscope.plans.common_sql import with_cleaned


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_distinct_sensors_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.year_month: (r.sensors, r.lines) for r in ap.approx_distinct_failing_sensors_month(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, with_cleaned(
        "SELECT year_month, count(DISTINCT sensor_id), count(*) FROM clean WHERE log_ts IS NOT NULL GROUP BY 1"))
    assert len(got) == len(exact)
    for ym, sensors, lines in exact:
        est, n = got[ym]
        assert n == lines
        assert abs(est - sensors) <= 0.05 * sensors


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_quantiles_within_one_percent_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.group_name: r for r in ap.approx_reading_quantiles_by_group(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, with_cleaned(
        "SELECT group_name, list(temperature ORDER BY temperature) FROM matched_all WHERE temperature IS NOT NULL GROUP BY 1"))
    assert len(got) == len(rows)
    for group, temps in rows:
        r = got[group]
        n = len(temps)
        assert r.n == n
        arr = np.array(temps)
        for q, value in zip((0.25, 0.5, 0.75, 0.99), (r.p25, r.p50, r.p75, r.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(arr, value, side="left") + 1
            hi = np.searchsorted(arr, value, side="right")
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1e-9, (group, q, value, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_heavy_hitters_meet_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.sensor_id: r.lines_est for r in ap.approx_top_sensors(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, with_cleaned(
        "SELECT sensor_id, count(*) FROM clean WHERE sensor_id IS NOT NULL GROUP BY 1"))
    total = sum(n for _, n in rows)
    exact = dict(rows)
    for sensor, n in exact.items():
        if n >= 0.01 * total:
            assert sensor in got
    for sensor, est in got.items():
        assert exact[sensor] >= (0.01 - 0.001) * total
        assert abs(est - exact[sensor]) <= 0.001 * total


def test_anomaly_scores_match_numpy(spark, sf_small):
    out = mo.reading_anomaly_scores(spark, sf_small).collect()
    rows = [(r.temperature, r.vibration) for r in out]
    both = np.array([(t, v) for t, v in rows if t is not None and v is not None])
    temps = np.array([t for t, _ in rows if t is not None])
    vibs = np.array([v for _, v in rows if v is not None])
    mean = np.array([temps.mean(), vibs.mean()])
    cov_tv = np.mean((both[:, 0] - both[:, 0].mean()) * (both[:, 1] - both[:, 1].mean()))
    cov = np.array([[temps.var(), cov_tv], [cov_tv, vibs.var()]])
    inv = np.linalg.inv(cov)
    for r in out:
        if r.temperature is None and r.vibration is None:
            assert r.score is None
        elif r.temperature is None:
            assert math.isclose(r.score, (r.vibration - mean[1]) ** 2 / cov[1, 1], rel_tol=1e-6)
        elif r.vibration is None:
            assert math.isclose(r.score, (r.temperature - mean[0]) ** 2 / cov[0, 0], rel_tol=1e-6)
        else:
            d = np.array([r.temperature, r.vibration]) - mean
            assert math.isclose(r.score, float(d @ inv @ d), rel_tol=1e-6, abs_tol=1e-9)


def test_forecast_beats_the_monthly_mean_on_held_out_months(spark, sf_medium):
    _, known = duckdb_rows(sf_medium, "SELECT DISTINCT equipment_id FROM equipment WHERE equipment_id IS NOT NULL")
    _, counts = duckdb_rows(sf_medium, with_cleaned(
        "SELECT equipment_id, year(log_ts) * 100 + month(log_ts), count(*) FROM matched_all GROUP BY 1, 2"))
    actual = {(equipment, month): n for equipment, month, n in counts}
    own, plain = [], []
    for through in (201912, *range(202001, 202009)):  # every month with three or more before it
        rows = mo.failure_forecast_next_month(spark, sf_medium, through).collect()
        assert {r.equipment_id for r in rows} == {e for (e,) in known} and {r.forecast_month for r in rows} == {202001 if through == 201912 else through + 1}
        for r in rows:
            n = actual.get((r.equipment_id, r.forecast_month), 0)
            own.append((r.forecast_failures - n) ** 2)
            plain.append((r.history_failures / r.history_months - n) ** 2)
    assert np.mean(own) < np.mean(plain)


def test_kmeans_separates_made_up_blobs(spark, tmp_path, monkeypatch):
    from faultscope.plans import inputs

    rng = np.random.default_rng(3)
    centres = [(20.0, -50.0), (90.0, 40.0), (55.0, 90.0)]
    rows, truth = [], {}
    for c, (t, v) in enumerate(centres):
        for i in range(200):
            key = ("blob.log", c * 1000 + i)
            rows.append((*key, float(t + rng.normal(0, 2)), float(v + rng.normal(0, 2))))
            truth[key] = c
    df = spark.createDataFrame(rows, "log_file string, line_no long, temperature double, vibration double")
    monkeypatch.setattr(inputs.Inputs, "failures_where", lambda self, condition: df.where(condition))
    out = mo.reading_kmeans_clusters(spark, "unused", k=3).collect()
    assert len(out) == len(rows)
    pairs = {}
    for r in out:
        pairs.setdefault(truth[(r.log_file, r.line_no)], set()).add(r.cluster)
    assert all(len(v) == 1 for v in pairs.values())
    assert len({next(iter(v)) for v in pairs.values()}) == 3
