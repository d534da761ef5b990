"""Stored tables: Parquet datasets under one location, and external databases over JDBC.

A location is a folder on storage every executor can reach; each table is a
sub-folder. Writes are single Spark jobs (executors write their partitions in
parallel and the job commits atomically), bound columns by name, and honour a
write mode:

* ``error``: refuse when the table exists, leaving it untouched;
* ``append``: add rows, so loading the same input twice doubles them;
* ``overwrite``: replace the whole table.

Replacing single ``year_month`` partitions uses dynamic partition overwrite,
so other months are never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_MODES = ("error", "append", "overwrite")

FAILURES = "failures"
EQUIPMENT_SENSORS = "equipment_sensors"
EQUIPMENT = "equipment"

# Stored column types; the failure table is partitioned by year_month.
STORED_SCHEMAS = {
    FAILURES: T.StructType(
        [
            T.StructField("log_ts", T.TimestampNTZType()),
            T.StructField("sensor_id", T.LongType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("vibration", T.DoubleType()),
            T.StructField("year_month", T.IntegerType()),
        ]
    ),
    EQUIPMENT_SENSORS: T.StructType(
        [T.StructField("equipment_id", T.LongType()), T.StructField("sensor_id", T.LongType())]
    ),
    EQUIPMENT: T.StructType(
        [
            T.StructField("equipment_id", T.LongType()),
            T.StructField("code", T.StringType()),
            T.StructField("group_name", T.StringType()),
        ]
    ),
}
PARTITION_COLUMNS = {FAILURES: ["year_month"]}


def table_location(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    location: str,
    name: str,
    mode: str = "error",
    partition_by: list[str] | None = None,
    columns: list[str] | None = None,
    gathered: bool = False,
) -> None:
    """Write ``df`` as table ``name`` under ``location`` with the given mode.

    ``gathered`` says that few tasks hold rows of each output partition already,
    which saves a shuffle. Mode ``error`` refuses before any work is done.

    ``columns`` selects and orders columns by name before writing, so inputs
    whose columns come in another order load the same. Rows whose partition
    value is null land in the default (null) partition.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "error":
        require_absent(df.sparkSession, location, [name])
    if partition_by is None:
        partition_by = PARTITION_COLUMNS.get(name, [])
    if columns is None and name in STORED_SCHEMAS:
        columns = STORED_SCHEMAS[name].fieldNames()
    out = df.select(*columns) if columns else df
    if partition_by and not gathered:
        out = rebalance(out, partition_by)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location(location, name))


def rebalance(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition it holds. The
    rebalance hint lets adaptive execution merge small output partitions and
    split a large one (a busy month) over several tasks.
    """
    return df.hint("rebalance", *partition_by)


def replace_partitions(df: DataFrame, location: str, name: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; all others keep their rows."""
    out = rebalance(df, partition_by)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(table_location(location, name))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a stored table back; partition columns are restored from folder names."""
    return spark.read.parquet(table_location(location, name))


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_location(location, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


class TableExistsError(AnalysisException, ValueError):
    """A table to be created is there already."""


def require_absent(spark: SparkSession, location: str, names: list[str]) -> None:
    """Fail when any of the tables exists, so that a job writes all of them or none."""
    existing = [name for name in names if table_exists(spark, location, name)]
    if existing:
        raise TableExistsError(f"tables exist already under {location}: {existing}")


def _ddl_type(data_type: T.DataType) -> str:
    return data_type.simpleString()


def create_catalog_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """Declare the three stored tables in the session catalog over their folders.

    Each is an external Parquet table; ``failures`` is partitioned by
    ``year_month``. Fails when a table of that name already exists, like
    ``CREATE TABLE`` without ``IF NOT EXISTS``. Returns the qualified names.
    """
    names = []
    for name, schema in STORED_SCHEMAS.items():
        qualified = f"{database}.{name}" if database else name
        columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        partitioned = f" PARTITIONED BY ({', '.join(PARTITION_COLUMNS[name])})" if name in PARTITION_COLUMNS else ""
        path = table_location(location, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
        if name in PARTITION_COLUMNS and table_exists(spark, location, name):
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        names.append(qualified)
    return names


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Bulk-append ``df`` to a database table: each task inserts its rows in batches.

    ``num_partitions`` caps concurrent connections by coalescing the input.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {**properties, "batchsize": str(batch_size)}
    out.write.jdbc(url, table, mode="append", properties=opts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
