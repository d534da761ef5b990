"""Secrets in texts: certain patterns, and credentials whose parts lie apart.

One pass over each text finds the certain secrets (assignments to
secret-like names, access keys, long hexadecimal strings) and the weak parts of
multipart credentials: identifiers such as a user name, free-standing random
strings, and endpoints (URLs and addresses). A weak part alone is no finding.
An interval join links the parts of a document that lie within ``reach``
characters, and a weak part is reported only when complementary parts are
there: a secret for an identifier or an endpoint, and for a weak secret an
identifier or an endpoint. Parts may overlap, as a secret inside a URL does, but
a name that looks random is not its own secret. Parts are joined by stretches of text, so a document
with very many parts is no more than many small groups.

Spans are (kind, start, end) in code points, end exclusive. Null texts count as
empty. Rows are told apart by a row number of their own, so repeated or null
ids are fine. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, read_table, share_library, stored, unused_name

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")
CERTAIN = KINDS[:3]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "random": "secret", "endpoint": "endpoint"}

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# A capital after a small letter, or a digit next to a letter.
MIXED = re.compile(r"[a-z](?=[A-Z])|[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
URL = re.compile(r"[a-z]{2,12}://[^\s\"'<>]+")
ADDRESS = re.compile(r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?::\d+)?(?![\d.])")

SPAN = "struct<start:int,rank:int,end:int>"


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every certain secret, leftmost and non-overlapping for each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _looks_random(token: str) -> bool:
    """Whether digits, capitals and small letters come mixed, unlike in words, dates and the paths of pages."""
    return any(c.isdigit() for c in token) and any(c.isupper() for c in token) and any(c.islower() for c in token) and len(MIXED.findall(token)) >= 4


def weak_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, rank, end) of possible credential parts that no certain span touches; those of one role do not overlap."""
    found = [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    if ":" in text or "=" in text:
        found += [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        found += [(m.start(), 5, m.end()) for m in URL.finditer(text)]
    if text.count(".") >= 3:
        found += [(m.start(), 5, m.end()) for m in ADDRESS.finditer(text)]
    starts, ends = [], []  # of the stretches that certain spans cover
    for start, _, stop in certain:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], stop)
        else:
            starts.append(start)
            ends.append(stop)
    kept, after = [], dict.fromkeys(ROLES.values(), 0)
    for span in sorted(found):
        at, role = bisect_right(ends, span[0]), ROLES[KINDS[span[1]]]
        if span[0] >= after[role] and (at == len(ends) or starts[at] >= span[2]):
            kept.append(span)
            after[role] = span[2]
    return kept


def as_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end in spans)


def find_parts(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts and digest of the certain spans, and both span lists, for every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                certain = certain_spans(text)
                counts = [sum(s[1] == rank for s in certain) for rank in range(len(CERTAIN))]
                rows.append((doc_id, *counts, hashlib.sha256(as_text(certain).encode()).hexdigest(), certain, weak_spans(text, certain)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "certain", "weak"])

    schema = f"doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, certain array<{SPAN}>, weak array<{SPAN}>"
    return map_rows(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), run, schema)


def complemented(parts: DataFrame, reach: int) -> DataFrame:
    """``row``, ``start``, ``rank``, ``end`` of the weak parts that have a complementary part within ``reach`` characters."""
    role = F.element_at(F.create_map(*(F.lit(x) for rank, kind in enumerate(KINDS) for x in (rank, ROLES[kind]))), F.col("rank"))
    listed = parts.where(F.size("weak") > 0).select("row", F.explode(F.concat("certain", "weak")).alias("s")).select("row", "s.*").withColumn("role", role)

    def stretches(before: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("start") - before) / reach), F.floor((F.col("end") + before) / reach)))

    weak = listed.where(F.col("rank") >= len(CERTAIN)).withColumn("stretch", stretches(0))
    others = listed.select("row", F.col("start").alias("other_start"), F.col("end").alias("other_end"), F.col("role").alias("other_role"), stretches(reach).alias("stretch"))
    near = (F.col("other_start") <= F.col("end") + reach) & (F.col("other_end") >= F.col("start") - reach)
    complement = (F.col("role") == "secret") != (F.col("other_role") == "secret")
    apart = (F.col("other_start") >= F.col("end")) | (F.col("other_end") <= F.col("start"))
    distinct = apart | (F.col("role") == "endpoint") | (F.col("other_role") == "endpoint")
    return weak.join(others, ["row", "stretch"]).where(near & complement & distinct).select("row", "start", "rank", "end").distinct()


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Every row of ``docs`` by ``doc_id`` with its ``certain`` spans, all its ``found`` spans, counts and digest."""
    parts = stored(find_parts(docs).withColumn("row", F.monotonically_increasing_id()), "credential-parts")
    linked = complemented(parts, reach).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked"))
    found = F.array_sort(F.concat("certain", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return parts.join(linked, "row", "left").select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "certain", found.alias("found"))


def masked(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """``text`` with every span replaced; overlapping spans are replaced as one."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, reach: int = 200, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; other rows and columns stay as they are.

    Each row is masked from its own spans, also when its id is null or repeated. ``n_chars``, where there is one,
    follows the new text.
    """
    share_library(docs.sparkSession)

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([text if spans is None else masked(text, [(s["start"], s["end"]) for s in spans], mask) for text, spans in zip(texts, found)], dtype=object)

    row, spans = unused_name(docs, "row_number"), unused_name(docs, "found_spans")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = scan_secrets(rows.select(F.col(row).alias("doc_id"), "text"), reach).where(F.size("found") > 0)
    out = rows.join(found.select(F.col("doc_id").alias(row), F.col("found").alias(spans)), row, "left").withColumn("text", replace("text", spans))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the certain ones, and all spans as text."""
    names = F.array(*(F.lit(k) for k in KINDS))
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")
    return scan_secrets(read_table(spark, data_dir, "documents")).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", listed.alias("spans"))
