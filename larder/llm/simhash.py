"""Near duplicates by SimHash, joined through a binary trie.

A text's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it set. Two texts are linked if their fingerprints
differ in few bits, and a document's component is what it reaches over links.

Links are found in a binary trie of the distinct fingerprints: pairs of nodes
are followed downwards together, adding up the bits in which their paths
differ, and are left as soon as more differ than are allowed. If two
fingerprints differ in at most ``d`` bits, one of their halves differs in at
most ``d // 2``. So the trie is built twice, once with either half on top, and
only ``d // 2`` errors are allowed in the upper half.

The topmost nodes are spread over tasks: each task has one node, and with it
the nodes whose paths are near enough. Fingerprints are distinct, and only so
many lie within a few bits of each other. So thousands of copies make no large
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import link_components
from larder.llm.texts import map_texts
from larder.llm.work_tables import stored

SEED = 42
#: Fingerprints below one of the topmost nodes, on average.
PER_NODE = 4096
#: A pair of nodes with so few pairs of fingerprints is compared at once.
SMALL = 16
HALF = 32


def fingerprint(text: str, words_in_shingle: int) -> int:
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes).tolist()
    ends = (ends - 1)[min(words_in_shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], words_in_shingle: int) -> DataFrame:
    """The ``keep`` columns and ``simhash``, the fingerprint as a signed integer."""

    def run(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, words_in_shingle) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, keep, "simhash long", lambda: run)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values)


def trie_pairs(home: np.ndarray, other: np.ndarray | None, depth: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``distance`` bits, and ``distance // 2`` in the upper half.

    ``home`` and ``other`` are sorted and each lie below one node at ``depth``;
    without ``other``, the pairs are those within ``home``. Of fingerprints in
    neighbouring places that are linked anyway, only a few pairs are given:
    enough for the same components.
    """
    same = other is None
    other = home if same else other
    left, right = _runs(home, distance), _runs(other, distance)
    nodes = np.array([[0, len(home), 0, len(other), 0]], np.int64)
    if not same:
        nodes[0, 4] = int(_popcount((home[:1] ^ other[:1]) >> np.uint64(64 - depth))[0]) if depth else 0
    found_a, found_b = [], []
    if same:
        close = np.flatnonzero(_popcount(home[1:] ^ home[:-1]) <= distance)
        found_a.append(home[close])
        found_b.append(home[close + 1])
    while len(nodes):
        a0, a1, b0, b1, _ = nodes.T
        small = ((a1 - a0) * (b1 - b0) <= SMALL) | (depth >= 64)
        for x, y, i, j in _leaves(nodes[small], home, other, left, right, same, distance):
            _, one = np.unique(i * (len(other) + 1) + j, return_index=True)
            found_a.append(x[one])
            found_b.append(y[one])
        nodes = nodes[~small]
        if not len(nodes):
            break
        nodes = _children(nodes, home, other, depth, same)
        depth += 1
        budget = distance // 2 if depth <= HALF else distance
        nodes = nodes[nodes[:, 4] <= budget]
        if same:  # nodes within one run of linked fingerprints have nothing to add
            nodes = nodes[left[nodes[:, 0]] != right[nodes[:, 3] - 1]]
    return np.concatenate([*found_a, home[:0]]), np.concatenate([*found_b, home[:0]])


def _runs(line: np.ndarray, distance: int) -> np.ndarray:
    """Numbers the runs of fingerprints in which each is linked to the next."""
    return np.concatenate([[0], np.cumsum(_popcount(line[1:] ^ line[:-1]) > distance)])[: len(line)]


def _children(nodes: np.ndarray, home: np.ndarray, other: np.ndarray, depth: int, same: bool) -> np.ndarray:
    """The pairs of children of each pair of nodes, with their errors."""
    a0, a1, b0, b1, errors = nodes.T
    bit = np.uint64(1 << (63 - depth))
    above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
    am = np.clip(np.searchsorted(home, (home[a0] & above) | bit), a0, a1)
    bm = np.clip(np.searchsorted(other, (other[b0] & above) | bit), b0, b1)
    pairs = [
        np.stack([a0, am, b0, bm, errors], axis=1),
        np.stack([am, a1, bm, b1, errors], axis=1),
        np.stack([a0, am, bm, b1, errors + 1], axis=1),
        np.stack([am, a1, b0, bm, errors + 1], axis=1)[~(same & (a0 == b0))],  # a node with itself: once
    ]
    found = np.concatenate(pairs)
    return found[(found[:, 0] < found[:, 1]) & (found[:, 2] < found[:, 3])]


def _leaves(nodes, home, other, left, right, same, distance) -> Iterator[tuple]:
    """Linked pairs below small pairs of nodes, with the runs that they join."""
    for start in range(0, len(nodes), 1 << 16):
        a0, a1, b0, b1, _ = nodes[start : start + (1 << 16)].T
        size = (a1 - a0) * (b1 - b0)
        pair = np.repeat(np.arange(len(size)), size)
        k = np.arange(size.sum()) - (np.cumsum(size) - size)[pair]
        i, j = a0[pair] + k // (b1 - b0)[pair], b0[pair] + k % (b1 - b0)[pair]
        close = _popcount(home[i] ^ other[j]) <= distance
        if same:
            close &= left[i] != right[j]
        i, j = i[close], j[close]
        yield home[i], other[j], left[i], right[j]


def _near_masks(depth: int, errors: int) -> list[int]:
    """Every difference of at most ``errors`` bits between two paths of ``depth`` bits."""
    masks = {0}
    for _ in range(errors):
        masks |= {m ^ (1 << k) for m in masks for k in range(depth)}
    return sorted(masks)


def links(distinct: DataFrame, distance: int, total: int) -> DataFrame:
    """Links between distinct fingerprints (``simhash``): ``a`` and ``b``.

    They join the same fingerprints as all links would. ``total`` is the
    number of fingerprints; it decides only how many tasks share the trie.
    """
    depth = min(24, max(1, int(np.ceil(np.log2(max(2, total) / PER_NODE)))))
    masks = F.array(*[F.lit(m) for m in _near_masks(depth, distance // 2)])
    turned = F.shiftleft("simhash", HALF).bitwiseOR(F.shiftrightunsigned("simhash", 64 - HALF))
    sides = distinct.select(F.posexplode(F.array(F.col("simhash"), turned)).alias("turn", "path"))
    own = F.shiftrightunsigned("path", 64 - depth)
    # a node's fingerprints also go to each near node with a smaller path
    spread = sides.select("turn", "path", own.alias("own"), F.explode(masks).alias("mask")).select(
        "turn", "path", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("node")
    )
    spread = spread.where("node <= own")

    def join(key: tuple, table: pa.Table) -> pa.Table:
        paths = table.column("path").to_numpy().view(np.uint64)
        paths = np.sort(paths)
        nodes = (paths >> np.uint64(64 - depth)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(nodes, prepend=-1))
        groups = np.split(paths, cuts[1:])
        node = key[1].as_py()
        home = groups[0] if len(groups) and nodes[0] == node else paths[:0]
        found = []
        if len(home):
            found = [trie_pairs(home, None, depth, distance), *(trie_pairs(home, g, depth, distance) for g in groups[1:])]
        a = np.concatenate([home[:0], *(x for x, _ in found)])
        b = np.concatenate([home[:0], *(y for _, y in found)])
        if key[0].as_py():
            a, b = ((x << np.uint64(HALF)) | (x >> np.uint64(64 - HALF)) for x in (a, b))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return spread.groupBy("turn", "node").applyInArrow(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int, distance: int, key: str = "doc_id") -> DataFrame:
    """For each document ``key``, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest ``key`` that the document reaches over
    links of at most ``distance`` differing bits, itself included. Texts
    without a word (null ones too) have the fingerprint 0, which is linked like
    any other. Repeated rows are kept. If every key of a component is null, so
    is its id.
    """
    marked = stored(fingerprints(docs, [key], words_in_shingle), "simhash")
    distinct = stored(marked.groupBy("simhash").agg(F.min(key).alias("first")), "simhash-distinct")
    found = stored(links(distinct.select("simhash"), distance, distinct.count()), "simhash-links")
    reached = link_components(found)
    grouped = distinct.join(reached, distinct.simhash == reached.node, "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "root").select("simhash", "component_id")
    return marked.join(components, "simhash").select(key, "simhash", "component_id")
