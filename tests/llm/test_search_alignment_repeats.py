"""Lexical search, token alignment and repeated passages, against direct implementations."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm import lexical_search, queries, repeated_passages, token_alignment
from larder.llm.tokens import BYTE_LETTERS, read_definition
from testdata import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def documents(data_dir):
    return dict(duckdb.sql(f"select doc_id, text from '{data_dir}/documents.parquet' order by doc_id").fetchall())


def terms_of(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_search(documents: dict, items: dict, k: int) -> set:
    counted = {d: Counter(terms_of(t)) for d, t in documents.items()}
    sizes = {d: sum(c.values()) for d, c in counted.items()}
    number, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holders = Counter(t for c in counted.values() for t in c)
    want = set()
    for item, text in items.items():
        scores = []
        for d, c in counted.items():
            score = 0
            for term in terms_of(text):
                if term in c:
                    spread = 100 - 75 + 75 * sizes[d] * number // total
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
                    score += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * spread))
            if score:
                scores.append((-score, d))
        want |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return want


def test_search_matches_scoring_every_document(spark, data_dir, documents):
    items = dict(duckdb.sql(f"select item_id, text from '{data_dir}/benchmark.parquet'").fetchall())
    got = {tuple(r) for r in queries.benchmark_search(spark, data_dir).collect()}
    assert got == plain_search(documents, items, 10)


def test_search_in_small_blocks_and_groups(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 12)
    draw = np.random.default_rng(3)
    vocabulary = ["the", "of", "Ätna", "rare1", "x", "déjà", "und"] + [f"w{k}" for k in range(30)]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(draw.choice(vocabulary, n, p=weights / weights.sum()))
    docs = {k: text(int(draw.integers(0, 40))) for k in range(200)} | {200: None, 201: "", 202: "-- !", 203: "the of x", 204: "the of x"}
    items = {k: text(8) for k in range(12)} | {12: None, 13: "?!", 14: "The THE of"}
    table = spark.createDataFrame([(k, t, 1.5) for k, t in docs.items()], "doc_id long, text string, score double").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {tuple(r) for r in lexical_search.search(table, asked, 3).collect()}
    assert got == plain_search(docs, items, 3)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b"), (None, "a"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A b"), (1, "c"), (None, "b")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(some, items.where("false")).count() == 0
    found = lexical_search.search(some, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, None), (1, 1, None), (1, 2, None)]


def tokenizers():
    first = Tokenizer.from_file(queries.tokenizer_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return first, second


def plain_alignment(documents: dict) -> set:
    first, second = tokenizers()
    letters = {chr(v): k for k, v in BYTE_LETTERS.items()}
    aligned = {}
    for d, text in documents.items():
        aligned[d] = ([], [], [])
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
        both = np.intersect1d(ends_a, ends_b)
        groups = [([], []) for _ in both]
        for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, ends, strict=True):
                groups[np.searchsorted(both, end)][side].append(i)
        aligned[d] = (a, b, groups)
    links = {d: [(x, y) for g in groups for x in g[0] for y in g[1]] for d, (_, _, groups) in aligned.items()}
    counts = Counter(p for found in links.values() for p in set(found))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    want = set()
    for d, (a, b, groups) in aligned.items():
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(counts[p] == most[p[0]] for p in links[d])
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        want.add((d, len(a), len(b), len(groups), len(links[d]), best, sum(counts[p] for p in links[d]), digest))
    return want


def test_alignment_matches_aligning_whole_texts(spark, data_dir, documents):
    assert {tuple(r) for r in queries.aligned_tokens(spark, data_dir).collect()} == plain_alignment(documents)


def test_alignment_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 50)
    draw = np.random.default_rng(5)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "　", "\x1c", "a", "Bc", "the", "naïve", "東京", "😀", "12", "3.5", "'s", ",", "<|endoftext|>", "<s>", "<0x0A>", "▁", "é", "\x00"]
    odds = np.array([8, *[1] * 7, *[3] * 13, 0.05, 1, 0.3])
    texts = ["".join(draw.choice(parts, int(draw.integers(1, 25)), p=odds / odds.sum())) for _ in range(1500)]
    docs = dict(enumerate([*texts, None, "", " ", "the", "the", "the cat", "x" * 3000]))
    table = spark.createDataFrame([(k, t, 7) for k, t in docs.items()], "doc_id long, text string, copies long").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = token_alignment.align_tokens(table, read_definition(queries.tokenizer_file()), file.read())
    assert {tuple(r) for r in found.collect()} == plain_alignment(docs)


def plain_removal(documents: dict, size: int) -> set:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in documents.items()}
    first = {}
    for d in sorted(words):
        for k in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][k : k + size]), d)
    want = set()
    for d, line in words.items():
        gone = {k + j for k in range(len(line) - size + 1) if first[tuple(line[k : k + size])] < d for j in range(size)}
        kept = " ".join(w for k, w in enumerate(line) if k not in gone)
        want.add((d, len(line), len(gone), kept))
    return want


def test_removal_matches_comparing_all_windows(spark, data_dir, documents):
    want = {(d, n, r, hashlib.sha256(t.encode()).hexdigest()) for d, n, r, t in plain_removal(documents, 50)}
    assert {tuple(r) for r in queries.documents_without_repeats(spark, data_dir).collect()} == want


@pytest.mark.parametrize(("size", "cell_bits"), [(3, 8), (12, 8), (12, 20)])
def test_removal_with_any_sketch(spark, monkeypatch, size, cell_bits):
    """However full the sketch is, the result is the same."""
    for name, value in {"WORDS_AT_ONCE": 100, "CHARS_AT_ONCE": 900, "ANCHORS_AT_ONCE": 40}.items():
        monkeypatch.setattr(repeated_passages, name, value)
    find = repeated_passages.possible_repeats
    monkeypatch.setattr(repeated_passages, "possible_repeats", lambda rows, keep, n: find(rows, keep, n, cell_bits))
    draw = np.random.default_rng(7)
    text = lambda n: [*map(str, draw.integers(0, 60, n))]
    shared = [text(30) for _ in range(4)]
    docs = {}
    for k in range(150):
        docs[k] = " ".join([*text(int(draw.integers(0, 50))), *shared[k % 4][k % 9 :], *text(5)] * (1 + k % 2))
    docs |= {150: None, 151: "", 152: docs[3], 153: docs[3], 154: "a\tb\n c"}
    table = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, places string").repartition(4)
    got = {tuple(r) for r in repeated_passages.remove_repeats(table, ["doc_id"], size).collect()}
    assert got == plain_removal(docs, size)


def test_removal_with_null_and_repeated_keys(spark):
    rows = [(1, "a b c d"), (1, "x a b c"), (2, "b c d"), (None, "a b c"), (None, "q r s"), (None, "q r s")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.remove_repeats(table, ["doc_id", "text"], 3).collect()
    want = [(1, "a b c d", 4, 0, "a b c d"), (1, "x a b c", 4, 0, "x a b c"), (2, "b c d", 3, 3, ""), (None, "a b c", 3, 3, ""), *[(None, "q r s", 3, 0, "q r s")] * 2]
    assert Counter(map(tuple, found)) == Counter(want)
    assert repeated_passages.remove_repeats(table.where("false"), ["doc_id"]).count() == 0
