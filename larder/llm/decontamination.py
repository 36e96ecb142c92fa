"""Finds benchmark questions in documents, re-worded ones with other values too.

Texts become templates: numbers, names and units give way to placeholders of
their type. Windows of template words are matched by hash. Then the values
behind the placeholders are compared: in a question asked again with other
values, each value of the original has one counterpart throughout, but for a
few that were changed by themselves. Windows that match by chance do not keep to that.

Windows of the words as they stand, without case, are matched beside them. So
plain copies are found whatever they consist of and however they are capitalised.

Documents have far more windows than benchmarks, so each is first looked up in
a bitmap of fixed size, and only possible matches are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.texts import WordTable
from larder.llm.work_tables import stored

WINDOW = 8
#: Matched words in a row, gaps aside, that make a leak; a shorter question has to match whole.
LEAST_WORDS = 13
BITMAP_BITS = 24
TEXTS_AT_ONCE = 256
#: Units of measure that count as placeholders.
UNITS = frozenset(
    "mm cm m km in ft mi inch inches foot feet mile miles metre metres meter meters g kg mg lb lbs oz pound pounds "
    "ton tons gram grams s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months "
    "year years ml l litre litres liter liters gallon gallons percent dollar dollars euro euros cent cents".split()
)
PLAIN, NUMBER, UNIT, NOTHING = 0, 1, 2, 3
NAME = 4
CAPITAL, ENDS = 1, 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def classify(words: list[bytes]) -> np.ndarray:
    """For each word: hash without case and punctuation, its type, and flags."""
    rows = np.zeros((len(words), 3), np.int64)
    for k, raw in enumerate(words):
        word = raw.decode()
        bare = word.strip("\"'`.,;:!?()[]{}<>*_-–—«»“”‘’…")
        low = bare.lower()
        kind = PLAIN if bare else NOTHING
        if any(c.isdigit() for c in bare):
            kind = NUMBER
        elif low in UNITS and len(low) > 1:
            kind = UNIT
        flags = CAPITAL * bare[:1].isupper() + ENDS * word.rstrip("\"')»”’").endswith((".", "!", "?", ":"))
        rows[k] = xxhash.xxh64_intdigest(low) >> 1, kind, flags
    return rows


class Templates:
    """Windows of the templates of texts."""

    def __init__(self, sizes: list[int]):
        self._sizes = sizes
        self._words = WordTable(classify)

    def windows(self, texts: list[str], wanted: np.ndarray | None) -> dict[str, np.ndarray]:
        """Text number, hash, place and size of each window, and its placeholders' values.

        Only windows in the bitmap ``wanted`` are given, if there is one. Template
        windows need at least half plain words to say anything. Windows with
        placeholders are also given with their words as they stand.
        """
        numbers, ends, rows = self._words.look_up(texts)
        rows = rows[numbers] if rows is not None else np.zeros((0, 3), np.int64)
        value, kind, flags = rows.T
        first = np.zeros(len(rows) + 1, bool)
        first[1:] = np.concatenate([(flags & ENDS) > 0])
        first[np.concatenate([[0], ends])] = True
        kind = np.where((kind == PLAIN) & ((flags & CAPITAL) > 0) & ~first[:-1], NAME, kind)
        there = kind != NOTHING
        ends = np.concatenate([[0], np.cumsum(there)])[ends]
        value, kind = value[there], kind[there]
        template = np.where(kind == PLAIN, value, kind).astype(np.uint64)
        slot = np.where(kind == PLAIN, 0, value)
        plain = np.concatenate([[0], np.cumsum(kind == PLAIN)])
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        found = []
        for size in self._sizes:
            starts = np.arange(max(0, len(template) - size + 1))
            if not len(starts):
                continue
            inside = text[starts] == text[starts + size - 1]
            plain_words = plain[starts + size] - plain[starts]
            for tokens, slots_of, said in (
                (template, slot, 2 * plain_words >= size),
                (value.astype(np.uint64), np.zeros_like(slot), plain_words < size),
            ):
                code = np.full(len(starts), size, np.uint64)
                with np.errstate(over="ignore"):
                    for k in range(size):
                        code = (code ^ tokens[k : k + len(starts)]) * FACTOR
                        code ^= code >> np.uint64(32)
                good = inside & said
                if wanted is not None:
                    place = (code & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
                    good &= (wanted[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0
                at = starts[good]
                slots = np.zeros((len(at), WINDOW), np.int64)
                for k in range(size):
                    slots[:, k] = slots_of[at + k]
                begin = np.concatenate([[0], ends])[text[at]]
                found.append((text[at], code[good].view(np.int64), at - begin, np.full(len(at), size), slots))
        if not found:
            return {"text": np.zeros(0, np.int64), "window": np.zeros(0, np.int64), "place": np.zeros(0, np.int64), "size": np.zeros(0, np.int64), "slots": np.zeros((0, WINDOW), np.int64), "words": np.diff(ends, prepend=0)}
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return dict(zip(("text", "window", "place", "size", "slots"), columns, strict=True)) | {"words": np.diff(ends, prepend=0)}


def template_windows(rows: DataFrame, key: str, sizes: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``window``, ``place``, ``size``, ``slots`` and ``words`` (in the text) of each window."""
    source = rows.select(key, F.coalesce("text", F.lit("")).alias("text"))
    added = "window long, place long, size long, words long, slots array<long>"
    schema = StructType([source.schema[key], *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(sizes)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                w = templates.windows(some.column(1).to_pylist(), wanted)
                if not len(w["text"]):
                    continue
                offsets = pa.array(np.arange(len(w["text"]) + 1, dtype=np.int32) * WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(w["text"])),
                        *(pa.array(w[c].astype(np.int64)) for c in ("window", "place", "size")),
                        pa.array(w["words"][w["text"]].astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(w["slots"].reshape(-1))),
                    ],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Which hashes occur, by their lowest bits: 2 MB whatever the number of windows."""
    place = F.col("window").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bits = windows.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(window & 63 as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """A row for each document and benchmark item found in it.

    Columns: ``key``, ``item``, ``matched_words`` and ``item_words``. A
    document is only in the result if it has a leak. Texts that are null or
    have no words match nothing. Rows with one ``key`` count as one document.
    """
    items = benchmark.select(F.col(item).alias("__item"), "text")
    short = template_windows(items, "__item", list(range(1, WINDOW + 1))).where(
        (F.col("size") == WINDOW) | (F.col("size") == F.col("words"))
    )
    asked = stored(short.distinct(), "benchmark-windows")
    sizes = sorted(r.size_ for r in asked.select(F.col("size").alias("size_")).distinct().collect())  # at most WINDOW rows
    said = template_windows(docs.select(F.col(key).alias("__key"), "text"), "__key", sizes, _bitmap(asked))
    said = said.select("__key", "window", F.col("place").alias("at"), F.col("slots").alias("values"))
    pairs = F.expr(
        "filter(zip_with(slots, values, (a, b) -> struct(a AS a, b AS b)), x -> x.a <> 0)"
    )
    met = said.join(asked, "window").select(
        "__key", "__item", "at", (F.col("at") - F.col("place")).alias("shift"), "size", "words", pairs.alias("pairs")
    )
    aligned = met.groupBy("__key", "__item", "shift").agg(
        (F.size(F.collect_set("at")) + F.max("size") - 1).alias("matched_words"),
        F.first("words").alias("item_words"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    # values with two counterparts, or that share one, were changed by themselves
    odd = F.expr("size(pairs) - least(size(array_distinct(pairs.a)), size(array_distinct(pairs.b)))")
    few = odd <= F.greatest(F.lit(1), F.floor(F.size("pairs") / 4))
    enough = F.col("matched_words") - odd >= F.least(F.lit(LEAST_WORDS), F.col("item_words") - odd)
    leaks = aligned.where(few & enough)
    return leaks.groupBy(F.col("__key").alias(key), F.col("__item").alias(item)).agg(
        F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")
    )
