"""Exact histogram of encoded document lengths, answering questions about every context limit.

Documents are encoded once and counted by their length in tokens. The histogram
has one row per length that occurs, however many documents there are. Suffix
sums over it give, for any limit, how many documents reach it, the tokens they
hold, and the total that is left when every document is cut at the limit.

Null texts count as empty and have length zero; repeated rows count each time;
other columns are ignored; an empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, read_table, stored, tokenizer_path

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1024
# White space beyond what the split pattern can look through in one match.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


@lru_cache(maxsize=4)
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def n_tokens(text: str, rank_file: str) -> int:
    """Number of tokens of a text; very long white space is split off by hand, as the pattern would do it."""
    encode, total, at = encoding(rank_file).encode_ordinary, 0, 0
    for space in LONG_SPACE.finditer(text):
        # The last white space before a word goes with the word.
        end = space.end() - (space.end() < len(text))
        whole = encoding(rank_file, r"(?s).+").encode_ordinary(text[space.start() : end])
        total, at = total + len(encode(text[at : space.start()])) + len(whole), end
    return total + len(encode(text[at:]))


def token_lengths(docs: DataFrame, rank_file: str) -> DataFrame:
    """``n_tokens`` of every row's text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [n_tokens(text, rank_file) for text in batch["text"]]}, dtype="int64")

    return map_rows(docs.select(F.coalesce("text", F.lit("")).alias("text")), run, "n_tokens long")


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """``n_tokens``, ``documents``: how many documents have each encoded length.

    Stored, as the sums read it more than once and the documents are to be encoded once.
    """
    return stored(token_lengths(docs, rank_file).groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-histogram")


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add ``documents_from`` and ``tokens_from``: documents at least this long, and their tokens.

    Sums run within blocks of lengths and, over one row per block, across them.
    ``all_documents`` and ``all_tokens`` are the totals, the same on every row.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = later.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(f"block_{c}").over(later), F.lit(0)).alias(f"later_{c}") for c in ("documents", "tokens")),
        *(F.sum(f"block_{c}").over(whole).alias(f"all_{c}") for c in ("documents", "tokens")),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", *(F.sum(c).over(inside).alias(f"inside_{c}") for c in ("documents", "tokens")))
    return sums.join(blocks, "block").select(
        "n_tokens", "documents", "tokens", *((F.col(f"inside_{c}") + F.col(f"later_{c}")).alias(f"{c}_from") for c in ("documents", "tokens")), "all_documents", "all_tokens"
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, one row per length that occurs.

    ``documents_cut`` are longer than the limit, ``tokens_kept`` is the corpus
    total when every document is cut at it, and ``share_within`` is the share of
    documents that fit whole: the length is the quantile of that share.
    Between two occurring lengths, ``tokens_kept`` grows by the upper row's
    ``documents_from`` per token of the limit.
    """
    sums = with_suffix_sums(histogram)
    longer = F.col("documents_from") - F.col("documents")
    return sums.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_from",
        "tokens_from",
        longer.alias("documents_cut"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_kept"),
        ((F.col("all_documents") - longer) / F.col("all_documents")).alias("share_within"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of all documents and what each means as a context limit."""
    return context_limits(length_histogram(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken")))
