"""Reading equipment records and checking them before a load.

Records come as one JSON array of flat objects. Three keys matter:
``equipment_id``, ``code`` and ``group_name``; others are ignored. Codes are
text and are kept exactly, including case, leading zeros and spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EQUIPMENT_COLUMNS = ["equipment_id", "code", "group_name"]

EQUIPMENT_SCHEMA = T.StructType(
    [
        T.StructField("equipment_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)


class MissingKeyError(ValueError):
    """An equipment record lacks one of its required keys."""


def read_equipment_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a file holding one JSON array, one row per element.

    ``multiLine`` is required: without it a pretty-printed array parses as
    mostly null rows and no error.
    """
    return spark.read.json(path, schema=EQUIPMENT_SCHEMA, multiLine=True, mode="FAILFAST")


def scan_equipment_records(records: DataFrame) -> DataFrame:
    """equipment_id, code and group_name of every record, repeats kept.

    An absent key gives null here; ``require_equipment_keys`` rejects those.
    """
    return records.select(
        F.col("equipment_id").cast("bigint").alias("equipment_id"),
        F.col("code").cast("string").alias("code"),
        F.col("group_name").cast("string").alias("group_name"),
    )


def missing_key_counts(records: DataFrame) -> dict[str, int]:
    """Number of records lacking each required key, in one pass."""
    row = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in EQUIPMENT_COLUMNS]).first()
    return {c: int(row[c]) for c in EQUIPMENT_COLUMNS}


def require_equipment_keys(records: DataFrame) -> DataFrame:
    """Fail when any record lacks equipment_id, code or group_name.

    Runs one aggregate over the records; on success returns them unchanged, so
    a load that follows writes nothing when this raises.
    """
    counts = missing_key_counts(records)
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise MissingKeyError(f"equipment records lack required keys: {bad}")
    return records
