"""The text queries over the sample tables, against direct implementations."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from larder.llm import packing, queries
from testdata import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def documents(data_dir):
    rows = duckdb.sql(f"select doc_id, text from '{data_dir}/documents.parquet' order by doc_id").fetchall()
    return dict(rows)


@pytest.fixture(scope="module")
def ids(documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    found = tokenizer.encode_batch([t or "" for t in documents.values()], add_special_tokens=False)
    return {d: np.array([*e.ids, 0], "<u4") for d, e in zip(documents, found, strict=True)}


def test_token_files(spark, data_dir, ids):
    want, start = [], 0
    for doc, line in ids.items():
        want.append((doc, start, len(line), zlib.crc32(line.tobytes())))
        start += len(line)
    assert sorted(map(tuple, queries.token_file_documents(spark, data_dir).collect())) == want


def test_packed_sequences(spark, data_dir, ids):
    rows = queries.packed_sequences(spark, data_dir).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for spans, total in [*((p, len(ids[d])) for d, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= 1024
    tokens = sum(map(len, ids.values()))
    assert len(sequences) <= -(-tokens // 1024) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_corpora_are_packed_in_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_RANGE", 10_000)
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = queries.packed_sequences(spark, data_dir).select("doc_id", "length", "sequence_id").collect()
    ranges = Counter()
    for r in rows:
        ranges[r.sequence_id >> 40] += r.length
    assert len(ranges) > 0.5 * sum(ranges.values()) / 10_000
    assert len({r.doc_id for r in rows}) == 1000


def test_shards(spark, data_dir, documents):
    rows = queries.document_shards(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    sizes, slots = Counter(), {}
    for r in rows:
        data = (documents[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    mean = sum(sizes.values()) / queries.SHARDS
    assert all(abs(sizes[k] - mean) <= largest + 0.05 * mean for k in range(queries.SHARDS))
    together, places = Counter(), {}
    for r in rows:
        together[documents[r.doc_id] or ""] += r.size
        places.setdefault(documents[r.doc_id] or "", set()).add(r.shard)
    assert all(len(places[t]) == 1 for t, size in together.items() if size <= mean)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_quality_verdicts(spark, data_dir, documents):
    for r in queries.quality_verdicts(spark, data_dir).collect():
        want = plain_counts(documents[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, data_dir, documents):
    prints = {d: plain_fingerprint(t or "") for d, t in documents.items()}
    line = np.array(list(prints.values()), np.uint64)
    group = np.array(list(prints))
    close = np.bitwise_count(line[:, None] ^ line[None, :]) <= 4
    while True:
        low = np.array([group[row].min() for row in close])
        if (low == group).all():
            break
        group = low
    want = {d: (f"{p:016x}", int(g)) for (d, p), g in zip(prints.items(), group, strict=True)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_components(spark, data_dir).collect()}
    assert got == want


def test_leaks_are_documents_with_a_whole_item(spark, data_dir, documents):
    items = duckdb.sql(f"select item_id, text from '{data_dir}/benchmark.parquet' where text is not null").fetchall()
    flat = {d: " ".join((t or "").split()) for d, t in documents.items()}
    want = {(d, i) for i, t in items for d, x in flat.items() if " ".join(t.split()) in x}
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, data_dir).collect()}
    assert want <= got
    assert len(got) <= 1.1 * len(want) + 1


def _held_out_accuracy(rows, truth):
    pairs = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    return np.mean([p == t for p, t in pairs])


def test_quality_scores_on_held_out_labels(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = queries.quality_scores(spark, data_dir).collect()
    truth = dict(duckdb.sql(f"select doc_id, quality from '{data_dir}/labels.parquet'").fetchall())
    assert all(0 <= r.score <= 1 for r in rows)
    assert len(rows) == 1000
    assert _held_out_accuracy(rows, truth) >= 0.95


def test_toxic_documents_are_found_and_others_left_alone(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    toxic = {d for d, y in duckdb.sql(f"select doc_id, toxic from '{data_dir}/labels.parquet'").fetchall() if y}
    labelled = {d for (d,) in duckdb.sql(f"select doc_id from '{data_dir}/labels.parquet' where toxic is not null").fetchall()}
    held = [r for r in rows if r.held_out and r.doc_id in labelled]
    found = {r.doc_id for r in held if r.predicted}
    wanted = {r.doc_id for r in held} & toxic
    assert all(0 <= r.score <= 1 for r in rows)
    assert len(found & wanted) >= 0.8 * len(wanted)
    assert len(found & wanted) >= 0.9 * len(found)


def test_languages_on_held_out_documents(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    truth = dict(duckdb.sql(f"select doc_id, lang from '{data_dir}/documents.parquet'").fetchall())
    rows = [r for r in queries.document_languages(spark, data_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) >= 0.97
