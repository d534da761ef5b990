"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Toxic documents,
exact copies and near copies go, secrets are masked, and what is left is packed
into token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultscope.llm.exact_dedup import drop_exact_duplicates
from faultscope.llm.packing import pack_documents
from faultscope.llm.secret_scan import redact_secrets
from faultscope.llm.shared import read_table, stored, tokenizer_path
from faultscope.llm.simhash import drop_near_duplicates
from faultscope.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifiers, fitted on ``labels``, call toxic go; a null text counts as empty and stays."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every text stays, the one with the largest id; null texts count as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies stays, the one with the smallest id; null texts count as empty."""
    return drop_near_duplicates(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in every row's own text; no row goes, and null texts stay null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row is encoded and packed, repeated ones each time; a null text holds the end token only."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret scans", secret_masking),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; what each stage keeps is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
