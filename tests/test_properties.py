"""Properties: rendering then parsing log lines is the identity; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultscope.operators.cleaning import clean_failure_log
from faultscope.operators.joins import sensor_counts

times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
readings = st.one_of(st.none(), st.decimals(min_value=-9999, max_value=9999, places=2).map(float))
rows = st.lists(
    st.tuples(times, st.integers(min_value=0, max_value=10**12), readings, readings),
    min_size=1,
    max_size=40,
)


def render(ts, sensor, temperature, vibration) -> str:
    """A made-up log line in the delivered layout."""

    def value(x):
        return "n/a" if x is None else f"{x:+.2f}" if x < 0 else f"{x:.2f}"

    return f"[{ts:%Y-%m-%d %H:%M:%S}]\tERROR\tsensor[{sensor:08d}]:\t(temperature\t{value(temperature)}, vibration\t{value(vibration)})"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_render_then_parse_is_identity(spark, data):
    lines = [("made-up.log", i + 1, render(*r), dt.datetime(2100, 1, 1)) for i, r in enumerate(data)]
    log = spark.createDataFrame(lines, "log_file string, line_no long, raw_line string, received_at timestamp")
    got = {r.line_no: (r.log_ts, r.sensor_id, r.temperature, r.vibration, r.year_month) for r in clean_failure_log(log).collect()}
    for i, (ts, sensor, t, v) in enumerate(data):
        assert got[i + 1] == (ts, sensor, t, v, ts.year * 100 + ts.month)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(min_value=1, max_value=7))
def test_counts_do_not_depend_on_partitioning(spark, data, parts):
    lines = [("made-up.log", i + 1, render(*r), dt.datetime(2100, 1, 1)) for i, r in enumerate(data)]
    lines += lines[::3]  # exact copies: the same line loaded twice
    log = spark.createDataFrame(lines, "log_file string, line_no long, raw_line string, received_at timestamp")
    one = sorted(map(tuple, sensor_counts(clean_failure_log(log.coalesce(1)), "year_month").collect()), key=str)
    many = sorted(map(tuple, sensor_counts(clean_failure_log(log.repartition(parts)), "year_month").collect()), key=str)
    assert one == many
