"""Best-fit packing of tokenised documents into training sequences of bounded length.

Every document is encoded and closed with an end token. Only documents longer
than a sequence are cut. Best-fit packing depends on the lengths alone, and there
are no more lengths than a sequence has tokens. So Spark counts the pieces of each
length, the counts are packed as a whole, and each piece finds its place by its
length and its number among the pieces of that length. No task ever holds the
sequences, however many there are.

Null texts count as empty and hold the end token only. Repeated rows are packed
each time, other columns are ignored, and an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultscope.llm.shared import map_rows, read_table, stored, tokenizer_path

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
BLOCK = 256  # pieces of one length and task that are numbered together
MAX_CACHED_WORDS = 1_000_000


class WordEncoder(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    The tokenizer never looks across white space, so a text's ids are those of
    its words in order. Words are remembered; the store is emptied when it
    reaches ``MAX_CACHED_WORDS``, which changes no result.
    """

    # The tokenizer's own split pattern; Latin-1 words are split here, all others by the tokenizer.
    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    # Separators for str.split() that the tokenizer takes as symbols, and the texts of its special tokens.
    WHOLE = regex.compile(r"[\x1c-\x1f]|<\|startoftext\|>|<\|endoftext\|>")

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        latin = (chr(c) for c in range(256) if not chr(c).isspace())
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in latin}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if word.isascii() or max(word) < "Ā":
            ids = [token.id for part in self.SPLIT.findall(word.lower()) for token in self.model.tokenize(part.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = _as_bytes(ids)
        return found

    def encode(self, text: str) -> bytes:
        if self.WHOLE.search(text):
            return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``limit`` tokens, with the CRC-32 of its ids.

    ``nth`` numbers the pieces of one length within the task ``part``.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part_id, seen = word_encoder(tokenizer_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at : at + 4 * limit]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), part_id, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), run, f"{PIECE}, part int, nth long")


def best_fit(counts: dict[int, int], limit: int, slack: int = 0) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: longest first, each into the fullest sequence that still takes it.

    Every (length, first, sequence, each, offset) says that the pieces of this
    length from number ``first`` on fill consecutive sequences from ``sequence``
    on, ``each`` of them in one, from ``offset`` on.
    """
    runs, n_sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # space left: first sequence and number of sequences
    for length in sorted(counts, reverse=True):
        first, total = 0, counts[length]
        for space in [*sorted(r for r in room if r >= length), limit]:
            each = space // length
            if space == limit:
                needed = -(-(total - first) // each)
                groups, n_sequences = [(n_sequences, needed)], n_sequences + needed
            else:
                groups = room.pop(space)
            for sequence, n in groups:
                filled = min(n, (total - first) // each)
                last = total - first - filled * each if filled < n else 0
                for at, width, take in ((sequence, filled, each), (sequence + filled, 1, last)):
                    if width and take:
                        runs.append((length, first, at, take, limit - space))
                        first += width * take
                        if (left := space - take * length) > slack:
                            room.setdefault(left, []).append((at, width))
                used = filled + (last > 0)
                if used < n:
                    room.setdefault(space, []).append((sequence + used, n - used))
            if first == total:
                break
    return runs


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, which counts those of one length from 0 on."""
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    # Blocks keep a length that most pieces have from landing in one task.
    blocks = starts.select("length", "part", "before", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / BLOCK))).alias("block"))
    return pieces.withColumn("block", F.floor(F.col("nth") / BLOCK)).join(blocks, ["length", "part", "block"]).withColumn("number", F.col("before") + F.col("nth"))


def pack_documents(docs: DataFrame, tokenizer_file: str, limit: int = 4096, end_id: int = 1, slack: int = 0) -> DataFrame:
    """One row per piece of a document: which tokens it has and its place in a sequence.

    A sequence with at most ``slack`` free tokens counts as full.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, limit, end_id), "token-pieces")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``limit`` rows
    lengths, firsts, sequences, each, offsets = np.array(sorted(best_fit(counts, limit, slack)), dtype=np.int64).reshape(-1, 5).T
    keys = (lengths << 40) + firsts

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("number").to_numpy()
            run = np.searchsorted(keys, (length << 40) + number, side="right") - 1
            past = number - firsts[run]
            yield batch.assign(sequence_id=sequences[run] + past // each[run], offset=offsets[run] + past % each[run] * length)

    names = [c.split()[0] for c in PIECE.split(", ")]
    return map_rows(numbered(pieces).select(*names, "number"), place, f"{PIECE}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
