"""What the corpus operators share: reading tables and storing intermediate ones."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    computed it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library, wherever the session was started."""
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def map_rows(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    share_library(df.sparkSession)
    return df.mapInPandas(run, schema)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def join_dealt(many: DataFrame, one: DataFrame, key: str, how: str = "inner", frequent: int = 5000, parts: int = 64) -> DataFrame:
    """``many`` joined to ``one``, which has at most one row per ``key``, with frequent keys dealt over several tasks.

    A key with more than ``frequent`` rows is split into ``parts``, and its row of
    ``one`` is repeated for each. There are at most rows / ``frequent`` such keys,
    which is what is broadcast.
    """
    hot = F.broadcast(many.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > frequent).select(key, F.lit(True).alias("hot")))
    others = [c for c in many.columns if c != key]
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(*others), F.lit(parts)).cast("int")).otherwise(F.lit(0))
    dealt = many.join(hot, key, "left").withColumn("part", part).drop("hot")
    copies = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    repeated = one.join(hot, key, "left").withColumn("part", F.explode(copies)).drop("hot")
    return dealt.join(repeated, [key, "part"], how).drop("part")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column in any spelling."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_of_each_group(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], largest: bool) -> DataFrame:
    """``docs`` with one row of each group, the one with the largest or else the smallest ``doc_id``.

    ``find_groups`` takes ``doc_id`` and ``text`` and returns ``doc_id`` and
    ``group`` of every row. It is given numbers of rows as ids, so rows with equal
    or null ids are told apart. A row without an id stays only if its group has no other.
    """
    number = unused_name(docs, "row_number")
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = find_groups(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "group")
    members = groups.join(rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id")), "row")
    place = F.struct("id", "row") if largest else F.struct(F.col("id").isNull().alias("last"), "id", "row")
    kept = members.groupBy("group").agg((F.max if largest else F.min)(place).alias("kept")).select(F.col("kept.row").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)
