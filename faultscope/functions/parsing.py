"""Column expressions that turn raw failure-log text into typed values.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
only, so parsing runs inside whole-stage codegen on the executors and never
goes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a line "white space only" (Java's \s class, spelled out
# so other regex engines agree on it).
BLANK_LINE_PATTERN = r"^[ \t\n\x0B\f\r]*$"

# The first decimal number in a field: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?"

# The first run of digits in a field.
INTEGER_PATTERN = r"[0-9]+"

# Characters the literal scrub keeps: digits, plus and minus.
SCRUB_PATTERN = r"[^0-9+-]"

# Fourteen digits read as year, month, day, hour, minute, second.
TIMESTAMP_DIGITS_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})$"

FIELD_SEPARATOR = "\t"

_CR = "\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """Drop exactly one carriage return at the end of a line, if present."""
    line = _col(line)
    return F.when(line.endswith(_CR), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column | str) -> Column:
    """True when a line is empty or holds white space only."""
    return _col(line).rlike(BLANK_LINE_PATTERN)


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab; quotes have no meaning."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def field(fields: Column | str, position: int) -> Column:
    """The 1-based field of a split line, or null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def digits_only(text: Column | str) -> Column:
    """Delete every non-digit character."""
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def scrub_characters(text: Column | str) -> Column:
    """Delete every character except digits, plus and minus; null stays null."""
    return F.regexp_replace(_col(text), SCRUB_PATTERN, "")


def parse_log_timestamp(text: Column | str) -> Column:
    """Timestamp without zone from a time field.

    Non-digits are deleted; exactly fourteen remaining digits that form a valid
    ``YYYYMMDDhhmmss`` time give the timestamp, anything else gives null. The
    digits are reshaped to ISO text and cast, which is independent of the
    session time zone (a zoned parser would shift clock-change hours).
    """
    digits = digits_only(text)
    iso = F.regexp_replace(digits, TIMESTAMP_DIGITS_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(F.length(digits) == 14, iso.try_cast("timestamp_ntz"))


def first_integer(text: Column | str) -> Column:
    """The first run of digits as a 64-bit integer, or null."""
    found = F.regexp_extract(_col(text), INTEGER_PATTERN, 0)
    return F.when(found != "", found.try_cast("bigint"))


def first_decimal(text: Column | str) -> Column:
    """The first decimal number in a field as a double, or null.

    ``n/a``, ``NaN`` and empty text hold no digits and give null.
    """
    found = F.regexp_extract(_col(text), DECIMAL_PATTERN, 0)
    return F.when(found != "", found.try_cast("double"))


def year_month(ts: Column | str) -> Column:
    """Year and month as one integer, such as 202001; null for a null time."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_start(year: int, month: int) -> Column:
    """First instant of a calendar month as a timestamp without zone."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, read as UTC."""
    # Built from the clock fields: differences of timestamps would follow the session's time zone.
    ts = _col(ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def timestamp_from_micros(col: str) -> Column:
    """The zone-free timestamp of ``epoch_micros_ntz``; the session time zone plays no part."""
    day = 86_400_000_000
    seconds = (F.pmod(F.col(col), F.lit(day)) / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.floor(F.col(col) / F.lit(day)).cast("int"), secs=seconds)
