"""Varied but lossless sub-word segmentation with a SentencePiece merge vocabulary.

In every word the best pair of neighbours is merged first, the leftmost among
equals. With dropout, a merge that comes up is skipped when a keyed hash falls
below the dropout rate, so a word may be split in less usual ways. The key holds
the seed, the document's id and text, and the word's place: every occurrence has
draws of its own, so a word's variety grows with the corpus. The same call always
gives the same ids, and another seed gives other ones. Without dropout the ids are
those of the SentencePiece library.

The words of many texts take their steps together, one merge or skip each, as
NumPy arrays. Very long words take them one by one from an agenda.

White space is kept as it is, and characters outside the vocabulary are written
as their UTF-8 bytes, so decoding returns the text exactly. Null texts count as
empty and have no ids. Repeated rows are encoded each time, other columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, read_table, tokenizer_path

SPACE = "▁"  # the sign for a space in SentencePiece vocabularies
LONG_WORD = 100  # characters
TOGETHER = 100  # texts encoded at once
NEVER = 2**62  # the place in line of a pair that is not in the vocabulary
PLACE = 2**32 - 1


def mixed(keys: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit key."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class MergeEncoder:
    """Encodes and decodes with one vocabulary, dropout rate and seed."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in normal}
        self.order = {piece: -model.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.content = {i: piece.encode() for piece, i in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.byte_ids = np.array([self.bytes[b] for b in range(256)], dtype=np.int32)
        # Two more ids than the vocabulary has: a character outside it, and what has been merged into its neighbour.
        self.foreign, self.gone = size, size + 1
        self.characters = np.full(0x110000, self.foreign, dtype=np.int32)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.line = np.zeros(size, dtype=np.int64)
        self.line[list(self.pieces.values())] = np.unique(list(self.order.values()), return_inverse=True)[1]
        self.table_pairs()
        self.skip_below = min(int(dropout * 2**64), 2**64 - 1)
        self.seed = seed

    def table_pairs(self) -> None:
        """Lay the pairs that make a piece into one table: a left piece's row starts where its entries hit free slots."""
        rows: dict[int, dict[int, int]] = defaultdict(dict)
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left is not None and right is not None:
                    rows[left][right] = i
        width, pick = self.size + 2, np.random.RandomState(0)
        slots = 8 * sum(map(len, rows.values())) + width
        self.pairs = np.full(slots + width, -1, dtype=np.int64)
        self.row = np.zeros(width, dtype=np.int64)
        for left, row in sorted(rows.items(), key=lambda entry: -len(entry[1])):
            rights = np.array(list(row))
            while (self.pairs[rights + (start := pick.randint(slots))] >= 0).any():
                pass
            self.row[left] = start
            self.pairs[rights + start] = left * width + np.array(list(row.values()))

    def joined(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that pairs make, and their places in line; ``at`` says where the pairs are."""
        pieces = self.pairs[self.row[left] + right] - left * np.int64(self.size + 2)
        known = (pieces >= 0) & (pieces < self.size)
        pieces[~known] = 0
        return pieces, np.where(known, (self.line[pieces] << 32) | at, NEVER)

    def merge_long(self, word: str, key: int) -> list[str]:
        """``word`` as its parts, each followed by an empty one for every further character."""
        parts, order = list(word), self.order
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(order[pair], i, i + 1, 2) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in order]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            joined = parts[left] + parts[right]
            if not parts[left] or not parts[right] or len(joined) != size:
                continue  # one side has been merged meanwhile
            if self.skip_below and xxhash.xxh64_intdigest(b"%d %d %d" % (left, right, size), key) < self.skip_below:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = following = after[right]
            if following < len(parts):
                before[following] = left
                if (pair := joined + parts[following]) in order:
                    heappush(agenda, (order[pair], left, following, len(pair)))
            if (previous := before[left]) >= 0 and (pair := parts[previous] + joined) in order:
                heappush(agenda, (order[pair], previous, left, len(pair)))
        return parts

    def merge(self, ids: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> None:
        """Merge the characters' ``ids`` in place, in words from each of ``starts``; the last id stands for the end."""
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        piece, line = self.joined(ids, np.append(ids[1:], self.foreign), np.arange(len(ids)))
        step = np.uint64(0)
        while len(starts):
            best = np.minimum.reduceat(line, starts)
            busy = best < NEVER
            starts, keys, at = starts[busy], keys[busy], best[busy] & PLACE
            line[at] = NEVER
            if self.skip_below:
                step += np.uint64(1)
                at = at[mixed(keys + step) >= np.uint64(self.skip_below)]
            right, previous = after[at], before[at]
            following = after[right]
            ids[at], ids[right], line[right] = piece[at], self.gone, NEVER
            after[at], before[following] = following, at
            # No piece holds a space after another character, or a line break, so words never reach into each other.
            for first, second in ((at, following), (previous, at)):
                piece[first], line[first] = self.joined(ids[first], ids[second], first)

    def encode_all(self, texts: list[str], draws: list[int]) -> list[np.ndarray]:
        """The ids of each text; another draw skips other merges."""
        whole = "".join(f"\n {text}" for text in texts) + "\n"  # a line break keeps texts apart
        codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(text) + 2 for text in texts])
        begins = np.concatenate([[0], ends[:-1]])
        space, line_break = codes == 32, codes == 10
        first = line_break.copy()
        first[1:] |= line_break[:-1] | (space[1:] & ~space[:-1])
        starts = np.flatnonzero(first)
        text_of = np.minimum(np.searchsorted(ends, starts, side="right"), len(texts) - 1)
        own = np.array([(self.seed + draw) % 2**64 for draw in draws], dtype=np.uint64)
        keys = mixed(mixed(own)[text_of] + (starts - begins[text_of]).astype(np.uint64))

        ids = self.characters[codes]
        long = np.flatnonzero(np.diff(starts, append=len(codes)) > LONG_WORD)
        words = [(starts[i], starts[i + 1], int(keys[i])) for i in long]
        for start, end, _ in words:
            ids[start:end] = self.foreign  # takes no part in the common steps
        self.merge(ids, starts, keys)
        for start, end, key in words:
            ids[start:end] = [self.pieces.get(part, self.foreign) if part else self.gone for part in self.merge_long(whole[start:end], key)]

        ids[begins] = ids[-1] = self.gone
        ids[(ends - 1)[ends - begins == 2]] = self.gone  # an empty text has no ids
        n_ids = (ids != self.gone).astype(np.int64)
        foreign = ids == self.foreign
        strange = codes[foreign]
        n_ids[foreign] += (strange >= 0x80).astype(np.int64) + (strange >= 0x800) + (strange >= 0x10000)
        out = np.repeat(ids, n_ids)
        out[out == self.foreign] = self.byte_ids[np.frombuffer(strange.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        return np.split(out, np.cumsum(n_ids)[ends[:-1] - 1])

    def encode(self, text: str, draw: int = 0) -> np.ndarray:
        return self.encode_all([text], [draw])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def merge_encoder(model_file: str, dropout: float, seed: int) -> MergeEncoder:
    return MergeEncoder(model_file, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``doc_id``, ``ids`` and ``lossless`` (decoding the ids gives the text) for every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = merge_encoder(model_file, dropout, seed)
        for batch in (rows[at : at + TOGETHER] for rows in batches for at in range(0, len(rows), TOGETHER)):
            ids = encoder.encode_all(batch["text"].tolist(), batch["draw"].tolist())
            same = [encoder.decode(own) == text for own, text in zip(ids, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "lossless": same})

    draw = F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")
    return map_rows(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), draw), run, "doc_id long, ids array<int>, lossless boolean")


def varied_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids under merge dropout, how many there are and whether they decode to the text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "lossless")
