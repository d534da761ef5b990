"""Reading the sensor-to-equipment sheet.

The sheet is delimited text with a header. Columns are chosen by header name
after the names are normalised, so a reordered sheet, extra columns or padded
names give the same result. Ids are read as text and converted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_COLUMNS = ["equipment_id", "sensor_id"]


class MissingColumnError(ValueError):
    """A required column is absent from a sheet."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim every column name and delete its inner spaces; case is kept.

    Two names that become equal would make later selection ambiguous, so that
    is an error.
    """
    cleaned = [name.strip().replace(" ", "") for name in df.columns]
    if len(set(cleaned)) != len(cleaned):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*cleaned)


def to_bigint(c: str, data_type: T.DataType) -> Column:
    """A 64-bit integer id: integer columns are widened, text is trimmed and converted.

    Text that is not an integer becomes null.
    """
    if isinstance(data_type, T.IntegralType):
        return F.col(c).cast("bigint")
    return F.trim(F.col(c).cast("string")).try_cast("bigint")


def scan_sensor_sheet(sheet: DataFrame) -> DataFrame:
    """equipment_id and sensor_id of every sheet row, repeats kept."""
    sheet = normalize_column_names(sheet)
    missing = [c for c in SENSOR_COLUMNS if c not in sheet.columns]
    if missing:
        raise MissingColumnError(f"sensor sheet lacks {missing}; it has {sheet.columns}")
    types = {f.name: f.dataType for f in sheet.schema.fields}
    return sheet.select(*[to_bigint(c, types[c]).alias(c) for c in SENSOR_COLUMNS])


def read_sensor_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Read one sheet or a folder of sheets, every file by its own header; columns are text.

    Files with the same header line are read together, and the columns of
    differing sheets are matched by their normalised names.
    ``scan_sensor_sheet`` picks and converts columns.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    sheets = None
    for row in headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).orderBy("header").collect():
        sheet = normalize_column_names(spark.read.csv(row["files"], sep=sep, header=True, encoding=encoding, inferSchema=False))
        missing = [c for c in SENSOR_COLUMNS if c not in sheet.columns]
        if missing:
            raise MissingColumnError(f"sensor sheet {row['files'][0]} lacks {missing}; it has {sheet.columns}")
        sheets = sheet if sheets is None else sheets.unionByName(sheet, allowMissingColumns=True)
    if sheets is None:
        raise MissingColumnError(f"no sensor sheet with a header under {path}")
    return sheets
