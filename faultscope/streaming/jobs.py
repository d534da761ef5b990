"""Structured Streaming jobs over delivered failure-log lines.

Every job reads log lines (log_file, line_no, raw_line, received_at) from a
Parquet file source, keeps its progress and operator state in a checkpoint
folder, and writes through a sink that tolerates a replayed micro-batch:

* aggregations run in update mode and ``foreachBatch`` writes each batch's
  changed rows to its own ``batch_id`` partition with dynamic overwrite, so a
  batch replayed after a restart replaces its own output; the current value of
  a key is the one from the latest batch that changed it;
* the windowed counts keep their lines, arrivals and counts in such partitions too,
  instead of an entry per line in a state store;
* the line load uses the file sink, whose commit log makes it exactly-once.

Re-delivered copies are recognised by (log_file, line_no), however late they
come: the de-duplication state never expires and is kept on disk, not in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faultscope.functions import epoch_micros_ntz
from faultscope.operators.cleaning import CLEAN_COLUMNS, parse_lines
from faultscope.sinks.storage import table_exists, table_location
from faultscope.sources.log import LINE_KEY, distinct_lines, parts_for

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EQUIPMENT_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.IntegerType()),
        T.StructField("equipment_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)
SENSOR_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)
ARRIVED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("log_ts", T.TimestampNTZType()),
        T.StructField("sensor_id", T.LongType()),
    ]
)
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("log_ts", T.TimestampNTZType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("equipment_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("failures", T.LongType()),
    ]
)
EPOCH_NTZ = "1970-01-01 00:00:00"


def read_log_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Log lines arriving as Parquet files under ``path``, oldest file first.

    ``path`` is a folder that files land in; a single Parquet file is watched
    through its folder with a file-name filter. ``files_per_trigger`` bounds
    each micro-batch; with 1, every delivered file is its own micro-batch, so
    event-time watermarks advance between deliveries. ``recursive`` watches
    files in sub-folders too, without reading folder names as columns.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _watched(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder).select(*LOG_SCHEMA.fieldNames())


def _watched(spark: SparkSession, path: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def event_time(ts: str = "log_ts") -> Column:
    """The UTC instant of a zone-less timestamp, as the zoned type watermarks need."""
    return F.timestamp_micros(epoch_micros_ntz(ts))


def to_ntz(instant: Column) -> Column:
    """Back from a UTC instant to a zone-less timestamp, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def clean_stream(lines: DataFrame) -> DataFrame:
    """Typed failure rows of a line stream, each (log_file, line_no) once, in whatever order files arrive."""
    parsed = parse_lines(lines).select("log_file", "line_no", *CLEAN_COLUMNS)
    return parsed.dropDuplicates(["log_file", "line_no"])


@dataclass
class UpdateLog:
    """A table of per-batch updates: each micro-batch's changed rows in partition ``batch_id``."""

    location: str
    name: str
    schema: T.StructType

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Written as it comes: adaptive execution is off inside micro-batches,
        # so a rebalancing step would add a full shuffle to every batch.
        out = batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            table_location(self.location, self.name)
        )

    def updates(self, spark: SparkSession) -> DataFrame:
        """All rows with their ``batch_id`` (none before the first update)."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if table_exists(spark, self.location, self.name):
            return spark.read.schema(full).parquet(table_location(self.location, self.name))
        return spark.createDataFrame([], full)

    def current(self, spark: SparkSession, keys: list[str], value: str) -> DataFrame:
        """The latest value of ``value`` for every key (no rows before the first update)."""
        latest = self.updates(spark).groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
        return latest.select(*self.schema.fieldNames())


def streaming_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session (same cluster, separate SQL settings) for starting streaming queries.

    ``state_partitions`` fixes how many partitions the stateful operators use
    (one per core by default); it is recorded in the checkpoint at the first
    start, so it should be sized for the state the query will hold. Batches
    that carry no data are skipped: results only change when lines arrive.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    child.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return child


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def equipment_month_counts(lines: DataFrame, mapping_inner: DataFrame, sink: UpdateLog, checkpoint: str) -> StreamingQuery:
    """Maintain matched failures per (year_month, equipment_id, code, group_name).

    The sensor-to-equipment mapping is static and joined to each micro-batch;
    state holds one count per key. Late lines still update their month.
    """
    rows = clean_stream(lines).where(F.col("year_month").isNotNull())
    matched = rows.join(mapping_inner, "sensor_id")
    counts = matched.groupBy("year_month", "equipment_id", "code", "group_name").agg(F.count(F.lit(1)).alias("failures"))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink.write)
    return run_available(writer, checkpoint)


def arrival_watermarks(failures: DataFrame, delay: str = "7 days") -> DataFrame:
    """``received_at``, ``mark``: the greatest log time among earlier arrivals, minus ``delay``.

    The running maximum goes over days first and then within each day.
    """
    arrivals = failures.groupBy("received_at").agg(F.max("log_ts").alias("latest")).withColumn("day", F.to_date("received_at"))
    days = arrivals.groupBy("day").agg(F.max("latest").alias("latest"))
    earlier = (Window.unboundedPreceding, -1)
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*earlier)).alias("days_before"))
    within = F.max("latest").over(Window.partitionBy("day").orderBy("received_at").rowsBetween(*earlier))
    return arrivals.withColumn("within", within).join(days, "day").select("received_at", (F.greatest("within", "days_before") - F.expr(f"interval {delay}")).alias("mark"))


@dataclass
class WindowCounts:
    """Lines per sensor and fixed event-time window, kept in tables under ``location`` as lines arrive.

    Each micro-batch adds its lines, the greatest log time of every arrival and its
    counts as partition ``batch_id``, so a replayed batch replaces its own output.
    A line is dropped when its window ends at or before the watermark of its
    arrival: the greatest log time of earlier arrivals, of all batches so far,
    minus ``delay``. How arrivals are cut into batches doesn't matter.
    """

    location: str
    window: str = "10 minutes"
    delay: str = "7 days"

    def __post_init__(self) -> None:
        self.lines = UpdateLog(self.location, "arrived_lines", ARRIVED_LINE_SCHEMA)
        self.arrivals = UpdateLog(self.location, "arrivals", ARRIVAL_SCHEMA)
        self.counts = UpdateLog(self.location, "sensor_window_counts", SENSOR_WINDOW_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        spark, parts = batch.sparkSession, parts_for(batch)
        self.lines.write(distinct_lines(batch, "received_at", "log_ts", "sensor_id", parts=parts), batch_id)
        lines = self.lines.updates(spark)
        new = lines.where(F.col("batch_id") == batch_id)
        self.arrivals.write(new.groupBy("log_file", "received_at").agg(F.max("log_ts").alias("log_ts")), batch_id)
        arrivals = self.arrivals.updates(spark).where(F.col("batch_id") <= batch_id)

        # Only earlier batches with lines of the same files can hold copies.
        files = arrivals.where(F.col("batch_id") == batch_id).select("log_file")
        earlier = arrivals.where(F.col("batch_id") < batch_id).join(files, "log_file", "left_semi")
        shared = [r.batch_id for r in earlier.select("batch_id").distinct().collect()]
        if shared:
            new = new.join(lines.where(F.col("batch_id").isin(shared)), LINE_KEY, "left_anti")

        marked = new.where("sensor_id is not null").withColumn("win", F.window("log_ts", self.window))
        marked = marked.join(arrival_watermarks(arrivals, self.delay), "received_at", "left")
        on_time = marked.where(F.col("mark").isNull() | (F.col("win.end") > F.col("mark")))
        keyed = on_time.select("sensor_id", F.col("win.start").alias("window_start")).repartition(parts, "sensor_id", "window_start")
        self.counts.write(keyed.groupBy("sensor_id", "window_start").agg(F.count(F.lit(1)).alias("lines")), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """sensor_id, window_start and the lines counted so far."""
        counts = self.counts.updates(spark)
        return counts.groupBy("sensor_id", "window_start").agg(F.sum("lines").alias("lines"))


def windowed_sensor_counts(lines: DataFrame, counts: WindowCounts, checkpoint: str) -> StreamingQuery:
    """Add newly arrived lines to ``counts``; lines without a time are left out."""
    timed = parse_lines(lines).select(*LINE_KEY, "received_at", "log_ts", "sensor_id").where("log_ts is not null")
    return run_available(timed.writeStream.foreachBatch(counts.add), checkpoint)


def equipment_hour_counts(lines: DataFrame, mapping_inner: DataFrame, sink: UpdateLog, checkpoint: str, threshold: int) -> StreamingQuery:
    """Matched failures per equipment and clock hour; changed counts at or above ``threshold`` go to the alert sink.

    No watermark applies to the hour windows, so late lines still count.
    Counts only grow, so a key's latest alert row holds its final count.
    """
    rows = clean_stream(lines).where(F.col("log_ts").isNotNull())
    matched = rows.join(mapping_inner, "sensor_id").withColumn("event_time", event_time())
    counts = matched.groupBy("equipment_id", F.window("event_time", "1 hour").alias("win")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    alerts = counts.where(F.col("failures") >= threshold).select(
        "equipment_id", to_ntz(F.col("win.start")).alias("window_start"), "failures"
    )
    writer = alerts.writeStream.outputMode("update").foreachBatch(sink.write)
    return run_available(writer, checkpoint)


def load_lines(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append each cleaned line once to a Parquet table partitioned by ``year_month``.

    The file sink records committed files in its own log, so a restart never
    writes a batch twice, and readers see only committed files.
    """
    rows = clean_stream(lines).select("log_file", "line_no", *CLEAN_COLUMNS)
    writer = rows.writeStream.format("parquet").option("path", path).partitionBy("year_month").outputMode("append")
    return run_available(writer, checkpoint)

