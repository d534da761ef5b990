"""SQL that states the cleaning and join rules independently of the Spark code.

The reports' reference SQL is written for DuckDB over views named
``failure_log``, ``equipment_sensors`` and ``equipment``. These common table
expressions are shared by all of it; each report module appends its own final
SELECT. Tests run the SQL in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

# Cleaned failures (``clean``), plus the raw pieces other checks need, and the
# two sensor-to-equipment mappings (``mapping_left`` keeps sheet rows without
# an equipment record, ``mapping_inner`` drops them).
CLEANED_FAILURES_CTE = r"""
log_lines AS (
    SELECT log_file, line_no, any_value(raw_line) AS raw_line, any_value(received_at) AS received_at
    FROM failure_log
    GROUP BY log_file, line_no
),
stripped AS (
    SELECT log_file, line_no, raw_line, received_at,
           CASE WHEN suffix(raw_line, chr(13)) THEN left(raw_line, length(raw_line) - 1) ELSE raw_line END AS line
    FROM log_lines
),
split_lines AS (
    SELECT *, string_split(line, chr(9)) AS f
    FROM stripped
    WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
),
parsed AS (
    SELECT log_file, line_no, raw_line, received_at, line,
           f[1] AS log_date, f[2] AS level, f[3] AS sensor, f[4] AS label,
           f[5] AS temperature_text, f[6] AS vibration_text, len(f) AS field_count,
           regexp_replace(f[1], '[^0-9]', '', 'g') AS ts_digits
    FROM split_lines
),
typed AS (
    SELECT *,
           CASE WHEN length(ts_digits) = 14 THEN try_strptime(ts_digits, '%Y%m%d%H%M%S') END AS log_ts,
           TRY_CAST(NULLIF(regexp_extract(sensor, '[0-9]+', 0), '') AS BIGINT) AS sensor_id,
           TRY_CAST(NULLIF(regexp_extract(temperature_text, '[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS temperature,
           TRY_CAST(NULLIF(regexp_extract(vibration_text, '[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS vibration
    FROM parsed
),
clean AS (
    SELECT *, CAST(year(log_ts) * 100 + month(log_ts) AS INTEGER) AS year_month
    FROM typed
),
mapping_left AS (
    SELECT s.sensor_id, e.equipment_id, e.code, e.group_name
    FROM equipment_sensors s LEFT JOIN equipment e ON e.equipment_id = s.equipment_id
),
mapping_inner AS (
    SELECT s.sensor_id, e.equipment_id, e.code, e.group_name
    FROM equipment_sensors s JOIN equipment e ON e.equipment_id = s.equipment_id
),
enriched_all AS (
    SELECT c.log_file, c.line_no, c.log_ts, c.sensor_id, c.year_month, c.temperature, c.vibration,
           m.equipment_id, m.code, m.group_name
    FROM clean c LEFT JOIN mapping_left m ON m.sensor_id = c.sensor_id
    WHERE c.log_ts IS NOT NULL
),
matched_all AS (
    SELECT c.log_file, c.line_no, c.log_ts, c.sensor_id, c.year_month, c.temperature, c.vibration,
           m.equipment_id, m.code, m.group_name
    FROM clean c JOIN mapping_inner m ON m.sensor_id = c.sensor_id
    WHERE c.log_ts IS NOT NULL
)"""


def with_cleaned(select: str) -> str:
    """A full statement: the shared CTEs followed by ``select``."""
    return f"WITH {CLEANED_FAILURES_CTE}\n{select.strip()}\n"
