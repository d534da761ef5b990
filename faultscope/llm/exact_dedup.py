"""Exact duplicate documents, found by a stream that remembers every text it has seen.

New documents are landed as small arrival records: the SHA-256 digest of the
text, the document's id and the file that holds its content. A streaming
aggregation reads them and keeps, in disk-backed state that never expires, one
entry per digest: the largest id, how many documents have it and where its
content is. Arrivals are counted per task before they reach the state, so a
text that makes up a third of the corpus is a handful of updates.

A digest that is hit more than once is only a candidate. The full texts behind
it are compared before it counts; texts that differ are grouped by the text
itself.

Null texts count as empty, so they are duplicates of one another. Repeated rows
are duplicates too. Columns other than ``doc_id`` and ``text`` are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import one_of_each_group, read_table, stored
from faultscope.session import new_work_dir

ARRIVAL = "doc_id long, digest binary, content_file string"
ENTRY = "digest binary, keep_id long, group_size long, content_file string"
SALTS = 16


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def _state_session(spark: SparkSession) -> SparkSession:
    child = spark.newSession()
    child.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # A state partition leaves the disk of its executor once it is committed to the checkpoint.
    child.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    child.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    child.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return child


def remember(docs: DataFrame, store: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Add ``docs`` to the texts remembered in folder ``store``; return the entry of every digest seen so far.

    A run that stops can be started again: the stream continues from its own
    checkpoint, and a repeated batch replaces its earlier output.
    """
    spark = docs.sparkSession
    _texts(docs).select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("content_file")).write.mode("append").parquet(f"{store}/arrivals")
    return continue_stream(spark, store)


def continue_stream(spark: SparkSession, store: str) -> DataFrame:
    """Take in the arrivals that the stream has not seen yet; return the entry of every digest."""
    arrivals = _state_session(spark).readStream.schema(ARRIVAL).parquet(f"{store}/arrivals")
    entries = arrivals.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max_by("content_file", F.coalesce("doc_id", F.lit(-(2**63)))).alias("content_file")
    )

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")

    query = entries.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    changes = spark.read.schema(f"{ENTRY}, batch long").parquet(f"{store}/entries")
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("keep_id", "group_size", "content_file"), "batch").alias("entry"))
    return latest.select("digest", "entry.*")


def differing_digests(docs: DataFrame, entries: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``digest`` values that stand for more than one text, by comparing the full texts of every hit.

    All texts of a digest are equal when the smallest equals the largest. The
    texts of one digest are spread over several tasks first.
    """
    hits = entries.where("group_size > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    texts = _texts(docs).select(digest(F.col("text")).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"), "text")
    spread = texts.join(hits, ["digest", "salt"]).groupBy("digest", "salt").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return spread.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("digest")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``digest`` for every row: which row of its equal texts stays."""
    store = new_work_dir(docs.sparkSession, "seen-texts")
    entries = stored(remember(docs, store, digest), "text-entries")
    arrivals = docs.sparkSession.read.schema(ARRIVAL).parquet(f"{store}/arrivals")
    groups = arrivals.join(entries, "digest").select("doc_id", "keep_id", "group_size", "digest")
    differing = stored(differing_digests(docs, entries, digest), "differing-digests")
    if differing.isEmpty():
        return groups
    texts = _texts(docs).withColumn("digest", digest(F.col("text"))).join(differing, "digest")
    exact = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    regrouped = texts.join(exact, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest")
    return groups.join(differing, "digest", "left_anti").select(*regrouped.columns).unionByName(regrouped)


def exact_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's SHA-256."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for every text, the one with the largest id; ids may be null or repeated."""
    return one_of_each_group(docs, lambda rows: exact_duplicates(rows).withColumnRenamed("keep_id", "group"), largest=True)
