"""Packing documents into training sequences along a space-filling curve.

Each document becomes a point: its tokens are hashed to signed coordinates of
a few dimensions and averaged. A Hilbert curve through that space gives the
documents an order in which neighbours are alike. Ranges of the curve go to
tasks, and each task lays its documents end to end and cuts the line into
sequences. Only the last sequence of a task is short of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import read_definition, text_encoder

LENGTH = 1024
AXES, CELLS = 3, 10  # dimensions of the space, and bits along each
TEXTS_AT_ONCE = 256
#: Sampled documents for each range, and at least.
PER_RANGE, LEAST = 20, 1000
#: A range, which one task orders and packs, has about so many tokens at most: 64 MB of ids.
TOKENS_PER_RANGE = 1 << 25


def token_points(vocabulary: int) -> np.ndarray:
    """Each token's signed coordinates: hashed, so the same in every task."""
    ids = np.arange(vocabulary, dtype=np.uint64)
    points = np.empty((vocabulary, AXES), np.float32)
    with np.errstate(over="ignore"):
        for axis in range(AXES):
            mixed = (ids + np.uint64(axis + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            points[:, axis] = (mixed >> np.uint64(40)).astype(np.float64) / (1 << 23) - 1
    return points


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers.

    Works from the coarsest cells to the finest: the curve's turns so far are
    kept as an exchange and a reflection of the axes (Skilling, 2004).
    """
    x = cells.astype(np.uint32).T.copy()
    axes = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = np.uint32(level - 1)
        for axis in range(axes):
            turned = (x[axis] & np.uint32(level)) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap).astype(np.uint32)
            x[axis] ^= swap.astype(np.uint32)
        level >>= 1
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & np.uint32(level), np.uint32(level - 1), np.uint32(0))
        level >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> np.uint32(bit)) & np.uint32(1))
    return key


@dataclass
class Curve:
    """Cell borders along each axis, the curve keys at which ranges start, and the tokens they were fitted on."""

    borders: np.ndarray
    splitters: np.ndarray
    tokens: int = 0

    def keys(self, points: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Curve place, then a hash of the document, so that copies of one text can be split."""
        cells = np.stack([np.searchsorted(self.borders[a], points[:, a]) for a in range(AXES)], axis=1)
        return (hilbert_key(cells, CELLS) << 32) | ties


def mean_points(ids: np.ndarray, sizes: np.ndarray, points: np.ndarray) -> np.ndarray:
    running = np.concatenate([np.zeros((1, AXES)), np.cumsum(points[ids], axis=0, dtype=np.float64)])
    ends = np.cumsum(sizes)
    return (running[ends] - running[ends - sizes]) / np.maximum(1, sizes)[:, None]


def fit_curve(sample: DataFrame, definition: str, end: int, ranges: int) -> Curve:
    """Cells with even shares of the sample, and ranges with even shares of its tokens.

    The sample is bounded, so its texts are encoded in tasks and its points
    collected.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        points = token_points(encoder.vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                ids, sizes = encoder.encode(some.column(1).to_pylist(), end)
                found = mean_points(ids, sizes, points)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes), *(pa.array(found[:, a]) for a in range(AXES))],
                    names=["tie", "size", *(f"x{a}" for a in range(AXES))],
                )

    schema = "tie long, size long, " + ", ".join(f"x{a} double" for a in range(AXES))
    table = sample.mapInArrow(measure, schema).toArrow()
    if not table.num_rows:
        return Curve(np.zeros((AXES, (1 << CELLS) - 1)), np.zeros(0, np.int64))
    points = np.stack([table.column(f"x{a}").to_numpy() for a in range(AXES)], axis=1)
    shares = np.arange(1, 1 << CELLS) / (1 << CELLS)
    curve = Curve(np.quantile(points, shares, axis=0).T.copy(), np.zeros(0, np.int64))
    keys, sizes = curve.keys(points, table.column("tie").to_numpy()), table.column("size").to_numpy()
    order = np.argsort(keys)
    filled = np.cumsum(sizes[order])
    cuts = np.searchsorted(filled, filled[-1] * np.arange(1, ranges) / ranges)
    curve.splitters, curve.tokens = np.unique(keys[order][cuts]), int(filled[-1])
    return curve


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = 0, key: str = "doc_id") -> DataFrame:
    """All documents cut into pieces that fill sequences of ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``token_ids`` (unsigned 32-bit, little-endian). ``end``
    follows each document, so a null or empty text is a piece of one token.
    Each id lies in one piece. Repeated rows are packed as often as they occur.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer)
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tie = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))
    rows = docs.select(tie.alias("tie"), F.coalesce("text", F.lit("")).alias("text"), F.col(key).cast("long").alias("doc_id"))
    count = docs.count()

    def fitted(ranges: int) -> tuple[Curve, int]:
        """The curve, and how many ranges the sample says are needed."""
        wanted = max(LEAST, PER_RANGE * ranges)
        share = wanted / max(wanted, count)
        sample = rows.where(F.pmod(F.xxhash64("tie"), F.lit(1 << 30)) < share * (1 << 30)).select("tie", "text")
        curve = fit_curve(sample, definition, end, ranges)
        return curve, int(curve.tokens / share / TOKENS_PER_RANGE) + 1

    curve, needed = fitted(ranges)
    if needed > ranges:
        ranges = needed
        curve, _ = fitted(ranges)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        points = token_points(encoder.vocabulary)
        small = np.uint16 if encoder.vocabulary <= 1 << 16 else np.uint32
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                ids, sizes = encoder.encode(some.column(1).to_pylist(), end)
                keys = curve.keys(mean_points(ids, sizes, points), some.column(0).to_numpy())
                data, ends = ids.astype(small).tobytes(), np.cumsum(sizes) * small().itemsize
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(2),
                        pa.array(np.searchsorted(curve.splitters, keys, side="right").astype(np.int32)),
                        pa.array(keys),
                        pa.array([data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "range", "curve", "ids"],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.uint16 if text_encoder(definition).vocabulary <= 1 << 16 else np.uint32
        sequence, used = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                pieces: list[tuple] = []
                some = batch.slice(first, TEXTS_AT_ONCE)
                for doc, packed in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    ids = np.frombuffer(packed, small).astype("<u4")
                    start = 0
                    while start < len(ids):
                        size = min(length - used, len(ids) - start)
                        pieces.append((doc, start, size, len(ids), sequence, used, ids[start : start + size].tobytes()))
                        start, used = start + size, used + size
                        if used == length:
                            sequence, used = sequence + 1, 0
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
                kinds = [*[pa.int64()] * 6, pa.binary()]
                columns = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    placed = rows.select("tie", "text", "doc_id").mapInArrow(place, "doc_id long, range int, curve long, ids binary")
    ordered = placed.repartitionById(ranges, "range").sortWithinPartitions("curve").select("doc_id", "ids")
    return ordered.mapInArrow(
        fill,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )
