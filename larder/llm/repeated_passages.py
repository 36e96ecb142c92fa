"""Removes passages that a document shares with an earlier one.

Every run of ``size`` words is a window. A window is repeated if the same words
also occur in a document with a smaller key, and all words that lie in a
repeated window are removed.

Most windows occur once, so a count-min sketch sorts them out first. Each
partition counts its windows by hash in a sketch; the sketches are merged, and
the estimate for a window is never below its true count. In a second pass over
the texts only windows that may occur twice are grouped exactly, so that none is
lost and those that only share cells of the sketch do no harm.

Neighbouring windows are counted together: each stands under its anchor, that
of its short word groups which has the smallest hash. Equal windows have equal
anchors, so the estimate stays an upper bound, with a twentieth of the entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.texts import WordTable

#: Words in the short groups that anchors are chosen from.
GROUP = 10
#: Each of the sketch's two rows has so many cells (as a power of two), in so many slices.
CELL_BITS, SLICES = 28, 64
TEXTS_AT_ONCE, CHARS_AT_ONCE = 256, 1 << 22
WORDS_AT_ONCE = 1 << 20
ANCHORS_AT_ONCE = 4_000_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(factor: int, count: int) -> np.ndarray:
    line = np.full(count, factor, np.uint64)
    line[:1] = 1
    return np.cumprod(line, dtype=np.uint64)


def run_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, from running sums."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    back = _powers(pow(factor, -1, 1 << 64), count)
    line = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(factor, len(words)), dtype=np.uint64)])
    return _mixed((line[size:] - line[:-size]) * back)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring values."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - span + reach], values[span - reach :]) if span > reach else values


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


class Windows:
    """The windows of texts, with the words' hashes kept from text to text."""

    def __init__(self, size: int):
        self._size, self._group = size, min(GROUP, size)
        self._words = WordTable(_word_hashes)

    def of(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Text number, place, two hashes and anchor of each window, some at a time."""
        numbers, ends, rows = self._words.look_up(texts)
        starts = np.concatenate([[0], ends[:-1]])
        for first in range(0, max(0, len(numbers) - self._size + 1), WORDS_AT_ONCE):
            words = rows[numbers[first : first + WORDS_AT_ONCE + self._size - 1]]
            one, two = (run_hashes(words[:, k], self._size, FACTORS[k]) for k in (0, 1))
            anchor = _smallest(run_hashes(words[:, 0], self._group, FACTORS[0]), self._size - self._group + 1)
            place = first + np.arange(len(one))
            text = np.searchsorted(ends, place, side="right")
            whole = place + self._size <= ends[text]
            yield text[whole], (place - starts[text])[whole], one[whole], two[whole], anchor[whole]


def _cells(anchors: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in either row of the sketch; the second row follows the first."""
    mixed, cells = _mixed(anchors), np.uint64(1 << cell_bits)
    return mixed % cells, (mixed >> np.uint64(64 - cell_bits)) + cells


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts, in the last column, are not too much at once."""
    for batch in batches:
        sizes = np.cumsum(np.nan_to_num(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = int(np.searchsorted(sizes, before + CHARS_AT_ONCE, side="right"))
            stop = min(max(stop, start + 1), start + TEXTS_AT_ONCE)
            yield batch.slice(start, stop - start)
            start = stop


def window_sketch(texts: DataFrame, size: int, cell_bits: int = CELL_BITS) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it was counted twice or more.

    The sketch has a fixed size, 64 MB unless said otherwise, whatever the number
    of texts. With more texts more windows are grouped that occur only once.
    """
    slice_cells = np.uint64((2 << cell_bits) // SLICES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held, waiting = Windows(size), [], 0

        def sketch() -> pa.RecordBatch:
            cells, often = np.unique(np.concatenate([c for a in held for c in _cells(a, cell_bits)]), return_counts=True)
            part = (cells // slice_cells).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(SLICES + 1)).astype(np.int32)
            lists = [(cells % slice_cells).astype(np.int32), np.minimum(often, 2).astype(np.int8)]
            columns = [pa.array(np.arange(SLICES, dtype=np.int32)), *(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in lists)]
            return pa.RecordBatch.from_arrays(columns, names=["slice", "cells", "counts"])

        for batch in _portions(batches):
            for text, _, _, _, anchor in windows.of([t or "" for t in batch.column(0).to_pylist()]):
                new = (np.diff(anchor, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0)
                held.append(anchor[new])
                waiting += len(held[-1])
            if waiting > ANCHORS_AT_ONCE:
                yield sketch()
                held, waiting = [], 0
        if waiting:
            yield sketch()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, number in enumerate(batch.column(0).to_pylist()):
                total = merged.setdefault(number, np.zeros(int(slice_cells), np.int8))
                cells, counts = (batch.column(c)[k].values.to_numpy() for c in (1, 2))
                total[cells] = np.minimum(total[cells] + counts, 2)
        for number, total in merged.items():
            bits = np.packbits(total == 2, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits], pa.binary())], names=["slice", "bits"])

    sketches = texts.select("text").mapInArrow(count, "slice int, cells array<int>, counts array<tinyint>")
    merged = sketches.repartition(SLICES, "slice").mapInArrow(merge, "slice int, bits binary").toArrow()
    repeated = np.zeros((SLICES, int(slice_cells) // 8), np.uint8)
    for number, bits in zip(merged.column(0).to_pylist(), merged.column(1), strict=True):
        repeated[number] = np.frombuffer(bits.as_buffer(), np.uint8)
    return repeated.reshape(-1)


@lru_cache(maxsize=1)
def _unpacked(sketch: bytes) -> np.ndarray:
    """A Python worker unpacks the sketch once for all its tasks."""
    return np.frombuffer(zstandard.decompress(sketch), np.uint8)


def possible_repeats(texts: DataFrame, keep: list[str], size: int, cell_bits: int = CELL_BITS) -> DataFrame:
    """The windows that may occur twice: the ``keep`` columns, ``place`` and 96 bits of hash in two columns."""
    packed = zstandard.compress(window_sketch(texts, size, cell_bits), 1)
    sketch = texts.sparkSession.sparkContext.broadcast(packed)
    source = texts.select(*keep, "text")
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL("place int, one long, two int").fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, repeated = Windows(size), _unpacked(sketch.value)
        for batch in _portions(batches):
            for text, place, one, two, anchor in windows.of([t or "" for t in batch.column(len(keep)).to_pylist()]):
                some = np.ones(len(anchor), bool)
                for cells in _cells(anchor, cell_bits):
                    some &= (repeated[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
                if some.any():
                    kept = [c.take(pa.array(text[some])) for c in batch.columns[: len(keep)]]
                    hashes = one[some].view(np.int64), (two[some] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    found = [pa.array(place[some].astype(np.int32)), *map(pa.array, hashes)]
                    yield pa.RecordBatch.from_arrays([*kept, *found], names=schema.names)

    return source.mapInArrow(find, schema)


def remove_repeats(docs: DataFrame, keep: list[str], size: int = 50, key: str = "doc_id") -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``n_removed`` and ``kept_text`` of each row.

    ``kept_text`` has the words that stay with one space between them. Words are
    runs of characters other than ASCII white space. Windows are judged on the
    texts as given: of three documents with one passage only the first keeps it.
    Rows with the same key are no earlier than each other, so they keep what they
    share; a null key comes after all others. Null and empty texts have no words.
    """
    # what is removed from a row follows from its key and text, so the two together name it
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(key).alias("key"), F.hash("text").alias("text_hash"), "text")
    # finding the windows twice costs less than keeping them: they take more room than the texts
    windows = possible_repeats(rows, ["key", "text_hash"], size)
    firsts = windows.where(F.col("key").isNotNull()).groupBy("one", "two").agg(F.min("key").alias("first"))
    repeated = windows.join(firsts, ["one", "two"]).where(F.col("key").isNull() | (F.col("first") < F.col("key")))
    marked = repeated.groupBy("key", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places"))
    marked = marked.select(F.col("key").alias("marked_key"), F.col("text_hash").alias("marked_hash"), "places")
    same = F.col("key").eqNullSafe(F.col("marked_key")) & (F.col("text_hash") == F.col("marked_hash"))
    source = rows.join(marked, same, "left").select("kept", "places", "text")
    schema = StructType([source.schema["kept"], *StructType.fromDDL("n_words long, n_removed long, kept_text string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            sizes, removed, texts = [], [], []
            for text, places in zip(batch.column(2).to_pylist(), batch.column(1), strict=True):
                words = (text or "").encode().split()
                sizes.append(len(words))
                gone = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    at = places.values.to_numpy()
                    gone += np.bincount(at, minlength=len(gone)) - np.bincount(at + size, minlength=len(gone))
                inside = np.cumsum(gone)[:-1] > 0
                removed.append(int(inside.sum()))
                if removed[-1]:
                    words = [w for w, out in zip(words, inside.tolist(), strict=True) if not out]
                texts.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(cut, schema).select("kept.*", "n_words", "n_removed", "kept_text")
