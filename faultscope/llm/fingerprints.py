"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``size`` smallest distinct hashes of a text's word shingles,
in order. Two sketches merge into the sketch of the joint shingle set, and they
estimate how alike the two sets are, how much of one lies in the other and how
many distinct shingles there are. Everything is built from column functions.

Words are separated by ASCII white space. A text with fewer words than a shingle
takes is one shingle; an empty or null text has an empty sketch. Two empty
sketches are alike (1), an empty and a filled one are not (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_SIZE = 256
HASH_SPAN = float(2**64)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, shingle_words: int = 5, size: int = SKETCH_SIZE) -> Column:
    """The smallest distinct shingle hashes of ``text`` in ascending order."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\t-\r]+"), "")
    return _once(words, lambda w: shingle_sketch(w, shingle_words, size))


def shingle_sketch(words: Column, shingle_words: int = 5, size: int = SKETCH_SIZE) -> Column:
    """The sketch of a text given as its list of words."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, shingle_words))))
    whole = F.slice(hashes, 1, F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
    return F.slice(F.sort_array(F.array_distinct(whole)), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of two texts, or of two parts of one, together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles of two texts that both have (0 to 1)."""
    shared = F.array_intersect(a, b)
    return _once(merge(a, b, size), lambda joint: F.when(F.size(joint) == 0, 1.0).otherwise(F.size(F.array_intersect(joint, shared)) / F.size(joint)))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    share = (F.element_at(a, -1).cast("double") + HASH_SPAN / 2) / HASH_SPAN
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too (0 to 1)."""
    joint = distinct_shingles(merge(a, b, size), size)
    share = resemblance(a, b, size) * joint / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
