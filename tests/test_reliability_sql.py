"""Failures that follow or accompany one another, filled readings and restated reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from faultscope.plans import readings, reports


def times(*minutes: float) -> list[int]:
    return [int(m * 60_000_000) for m in minutes]


def test_filling_beats_the_mean_where_values_follow_time(spark):
    from faultscope.operators.interpolation import filling_error

    rows = [(i, 1, us, us / 1e6, None) for i, us in enumerate(times(*range(200)))]
    lines = spark.createDataFrame(rows, "line int, k int, us long, v double, w double")
    (error,) = filling_error(lines, "k", ["v", "w"], ["line"]).collect()
    assert error.column_name == "v" and error.hidden >= error.filled > 5
    assert error.filling_rmse < 1e-6 < error.mean_rmse


def test_a_place_with_many_members_is_joined_in_blocks(spark):
    from faultscope.operators.together import shared_places

    rows = [(1, m) for m in range(60)] + [(2, m) for m in range(3)] + [(3, 1)]
    got = shared_places(spark.createDataFrame(rows, "place int, m int"), ["place"], "m", block_size=7)
    pairs = sorted(map(tuple, got.collect()))
    assert pairs == [(p, a, b) for p, n in ((1, 60), (2, 3)) for a in range(n) for b in range(a + 1, n)]


def test_overlaps_do_not_depend_on_bucket_size(spark):
    """Made-up intervals: long, touching, single points, equal ones, and two of one owner."""
    from faultscope.operators.intervals import overlapping_pairs

    day = 86_400_000_000
    spans = [(1, 0, 40 * day), (2, day, day), (2, 3 * day, 5 * day), (3, 5 * day, 6 * day), (4, 5 * day, 6 * day), (5, -2 * day, 0), (6, 41 * day, 41 * day), (1, 41 * day, 42 * day)]
    intervals = spark.createDataFrame([(7, *s) for s in spans], "g int, owner int, first_us long, last_us long")
    expected = sorted((7, *a, *b) for a in spans for b in spans if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2])
    for days in (1, 7, 1000):
        assert sorted(map(tuple, overlapping_pairs(intervals, "g", "owner", days).collect())) == expected
