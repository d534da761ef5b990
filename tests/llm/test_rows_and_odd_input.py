"""Rows with null or repeated ids, very long white space, deep JSON: each has a defined result. All texts are made up."""

from __future__ import annotations

import random
import zlib

import pytest

from faultscope.llm import exact_dedup, packing, secret_scan, simhash, token_counts, tool_calls
from faultscope.llm.shared import tokenizer_path

ROWS = [(1, "alpha"), (1, "only here"), (2, "alpha"), (None, "alpha"), (None, "no id"), (None, "no id"), (3, None), (3, ""), (3, None), (4, "beta"), (4, "beta")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(ROWS)], "doc_id long, text string, Row_Number int")


def test_one_row_of_every_text_stays(rows):
    kept = exact_dedup.drop_exact_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == [("", 3), ("alpha", 2), ("beta", 4), ("no id", 0), ("only here", 1)]
    assert exact_dedup.drop_exact_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_every_near_group_stays(rows):
    kept = simhash.drop_near_duplicates(rows)
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == [("", 3), ("alpha", 1), ("beta", 4), ("no id", 0), ("only here", 1)]
    assert simhash.drop_near_duplicates(rows.limit(0)).count() == 0


def test_ordinary_addresses_are_left_alone(spark):
    # Made-up addresses: a page's path is no secret, a webhook's key is one.
    page = "See https://www.example.org/News/2020/Election-Results-In-Full today"
    hook = "post to https://hooks.example.com/T02AB/x9Kd3mQ7vLp2Zr8TnW4yBc6H now"
    docs = spark.createDataFrame([(1, page, "a"), (2, hook, "b")], "doc_id long, text string, _id string")
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert masked[1] == page and "x9Kd3mQ7" not in masked[2] and masked[2].startswith("post to ")


def test_certain_secrets_follow_their_patterns():
    pick = random.Random(7)
    parts = ["token", "PassWord", "api_key", "apikey", '"', "'", " ", " = ", ":", "=", "AKIA", "AKIAB2C3D4E5F6G7H8", "0a" * 16, "f" * 31, "secretsecret=", "x.y/z-9", "é", "\n"]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=12))
        spans = [(m.start(), 1, m.end()) for m in secret_scan.ACCESS.finditer(text) if m.end() - m.start() >= 16]
        at = 0
        while at < len(text):  # the longest match at each place, plainly
            end = next((e for e in range(at, len(text) + 1) if e == len(text) or text[e] not in "0123456789abcdef"), at)
            if end - at >= 32:
                spans.append((at, 2, end))
            at = max(end, at + 1)
        assert [s for s in secret_scan.certain_spans(text) if s[1] > 0] == sorted(spans)


def test_pieces_hold_the_tokens_they_name(spark):
    docs = spark.createDataFrame([(1, "one two three " * 40), (2, "x"), (3, None), (3, "x")], "doc_id long, text string")
    file = tokenizer_path("word_bpe_49k.json")
    encoder = packing.word_encoder(file)
    whole = {1: encoder.encode("one two three " * 40), 2: encoder.encode("x"), 3: b""}
    pieces = packing.pack_documents(docs, file, limit=16).collect()
    for r in pieces:
        ids = whole[r.doc_id] + (1).to_bytes(4, "little")
        if r.doc_id != 3:
            assert r.start == 16 * r.piece and r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
    tokens = sum(r.length for r in pieces)
    assert len({r.sequence_id for r in pieces}) == -(-tokens // 16)


def test_small_pieces_fill_the_last_room():
    runs = packing.best_fit({4090: 1000, 1: 6000}, 4096)
    assert {s for _, _, s, _, _ in runs} and max(s for _, _, s, _, _ in runs) < 1000


def test_long_white_space_is_counted():
    file = tokenizer_path("byte_bpe_50k.tiktoken")
    encode = token_counts.encoding(file).encode_ordinary
    for text in ("a" + " " * 120_000 + "b", " " * 120_000, "\n" * 120_000 + "\nword", "a b  c\n\n d"):
        assert token_counts.n_tokens(text, file) == len(encode(text))
    assert token_counts.n_tokens("x" + " " * 3_000_000, file) > 1


def test_odd_arguments_are_errors_of_their_call(spark):
    arguments = ['{"x":"\\ud800"}', "[" * 100_000, '{"x":1}', '{"x":true}', '{"x":"t"}']
    calls = spark.createDataFrame([(1, i, f"c{i}", "t", a) for i, a in enumerate(arguments)], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schema = {"t": {"properties": {"x": {"type": ["string", "integer"]}}}}
    got = {r.turn: r for r in tool_calls.link_tool_calls(calls, results, schema).collect()}
    assert got[0].errors == [] and '"x":"\\ud800"' in got[0].record
    assert got[1].errors == ["arguments: not JSON"]
    assert [got[i].errors for i in (2, 3, 4)] == [[], ["arguments.x: not of type string or integer"], []]
