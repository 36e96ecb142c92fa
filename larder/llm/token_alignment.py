"""How the tokens of two tokenizers line up, over a whole corpus.

Texts are first brought together by their full text, so that each distinct one
is tokenised and aligned once, however many documents hold it. Where a token of
either tokenizer ends at the same byte, the text is cut, and the tokens between
two cuts make a group. All pairs of one token from each side of a group are
linked. How many documents hold a pair linked is counted over the corpus, each
distinct text counting as often as it occurs. The measures of a text then go
to all documents that hold it.

Both tokenizers start a new token at a single space between two words. So words
are aligned by themselves, and only when a Python worker meets them first.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.texts import map_texts
from larder.llm.tokens import BREAK, BYTE_LETTERS, RUNS
from larder.llm.work_tables import stored

WORDS_KEPT = 400_000
#: Pairs whose counts are sent to every task at a time.
PAIRS_AT_ONCE = 4_000_000
SPACE = "▁"


class WordAligner(dict):
    """Maps a word, without the space before it, to its number, and keeps what was found for it."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pieces)
        letters = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        self._sizes_a = {i: sum(1 for c in t if c in letters) for t, i in self._a.get_vocab().items()}
        self._bytes_b = [self._piece(i) for i in range(self._b.vocab_size())]
        self._reset()

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def _reset(self) -> None:
        self.clear()
        self._fresh: list[str] = []
        self.shown: list[str] = []  # the groups of each word, written out
        self.counts = np.zeros((0, 5), np.int64)  # tokens of either side, groups, links, 1 if the bytes differ
        self._pairs = np.zeros(0, np.int64)
        self._starts = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self._fresh.append(word)
        return number

    def _align(self, a: list[int], b: list[int]) -> tuple[str, int, list[int]]:
        """The groups written out, how many there are, and the linked pairs."""
        groups, pairs, i, j = [], [], 0, 0
        while i < len(a):
            first, second = i, j
            left, right = self._sizes_a[a[i]], len(self._bytes_b[b[j]])
            i, j = i + 1, j + 1
            while left != right:
                if left < right:
                    left += self._sizes_a[a[i]]
                    i += 1
                else:
                    right += len(self._bytes_b[b[j]])
                    j += 1
            groups.append(f"{','.join(map(str, a[first:i]))}|{','.join(map(str, b[second:j]))}")
            pairs += [x * len(self._bytes_b) + y for x in a[first:i] for y in b[second:j]]
        return ";".join(groups), len(groups), pairs

    def _learn(self) -> None:
        ours = self._a.encode_batch_fast([" " + w for w in self._fresh], add_special_tokens=False)
        theirs = self._b.encode(self._fresh, num_threads=1)
        counts, pairs, sizes = [], [], []
        for word, a, b in zip(self._fresh, ours, theirs, strict=True):
            a, wanted = a.ids, b" " + word.encode()
            same = sum(map(self._sizes_a.__getitem__, a)) == len(wanted) and b"".join(map(self._bytes_b.__getitem__, b)) == wanted
            shown, groups, linked = self._align(a, b) if same else ("", 0, [])
            self.shown.append(shown)
            counts.append((len(a), len(b), groups, len(linked), not same))
            pairs += linked
            sizes.append(len(linked))
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._pairs = np.concatenate([self._pairs, np.array(pairs, np.int64)])
        self._fresh = []

    def look_up(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the words of each text; an empty text has none."""
        if len(self) > WORDS_KEPT:
            self._reset()
        found = []
        for text in texts:
            words = []
            if text:  # the space that both put first is one between words, unless white space follows
                words = BREAK.split(text) if any(x in text for x in RUNS) else text.split(" ")
                if text[0].isspace() or text[-1].isspace():
                    words = BREAK.split(text)
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self._fresh:
            self._learn()
        return found

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """The linked pairs of these words in a row."""
        sizes = self._starts[words + 1] - self._starts[words]
        ends = np.cumsum(sizes)
        return self._pairs[np.repeat(self._starts[words] - (ends - sizes), sizes) + np.arange(sizes.sum())]

    def measure(self, texts: list[str]) -> list[pa.Array]:
        """Tokens of either side, groups, links, groups written out, and linked pairs with their times."""
        rows, groups, pairs, times = [], [], [], []
        for words in self.look_up(texts):
            row = self.counts[words].sum(axis=0)
            if row[4]:
                words, row = words[:0], np.zeros(5, np.int64)
            rows.append(row[:4])
            groups.append(hashlib.sha256(";".join(map(self.shown.__getitem__, words.tolist())).encode()).hexdigest() if len(words) else "")
            linked, often = np.unique(self.pairs(words), return_counts=True)
            pairs.append(linked)
            times.append(often)
        cuts = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(x), t)) for x, t in ((pairs, pa.int64()), (times, pa.int32()))]
        return [*(pa.array(c) for c in np.array(rows).T), pa.array(groups), *lists]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> WordAligner:
    """A Python worker keeps the aligner from task to task."""
    return WordAligner(byte_level, pieces)


def pair_counts(texts: DataFrame, second_size: int) -> DataFrame:
    """``pair``, ``documents`` that hold it linked, and ``best``: no pair of its first token is held by more."""
    each = texts.select(F.explode("pairs").alias("pair"), "copies")
    counts = stored(each.groupBy("pair").agg(F.sum("copies").alias("documents")), "aligned-pairs")
    first = F.floor(F.col("pair") / F.lit(second_size)).alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _add_counts(texts: DataFrame, counts: pa.Table) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the pairs in ``counts`` are worth."""
    counts = counts.sort_by("pair")
    known, documents = counts.column("pair").to_numpy(), counts.column("documents").to_numpy()
    best = counts.column("best").to_numpy()
    schema, names = texts.schema, texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0) if len(known) else times * 0
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            columns = {n: batch.column(n) for n in names}
            for name, worth in (("n_best", best), ("count_sum", documents)):
                line = np.concatenate([[0], np.cumsum(times * worth[at] if len(known) else times)])
                columns[name] = pc.add(columns[name], pa.array(np.diff(line[ends], prepend=0)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return texts.mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``byte_level`` defines a byte-level BPE tokenizer (JSON), ``pieces`` is a
    sentencepiece model. Columns: ``key``; ``n_a`` and ``n_b``, tokens by either;
    ``n_groups``; ``n_links``; ``n_best``, links that are the most usual one of
    their first token; ``count_sum``, over all links the number of documents
    that hold the same pair linked; ``groups_sha256``, of all groups written
    as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, and those that either
    tokenizer can't give back byte by byte, have no tokens: zeros, and ''.
    Repeated rows stay and count as documents of their own. Other columns are not looked at.
    """
    from sentencepiece import SentencePieceProcessor

    second_size = SentencePieceProcessor(model_proto=pieces).vocab_size()
    distinct = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    distinct = distinct.withColumn("text_id", F.unhex(F.md5("text")))
    measures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    texts = map_texts(distinct, ["text_id", "copies"], measures, lambda: _aligner(byte_level, pieces).measure)
    texts = stored(texts, "aligned-texts")
    counts = stored(pair_counts(texts, second_size), "pair-counts")
    parts = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    texts = texts.drop("copies").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        texts = _add_counts(texts, counts.where(F.pmod("pair", F.lit(parts)) == part).toArrow())
        if part + 1 < parts:
            texts = stored(texts, "aligned-texts")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select(key, F.unhex(F.md5("text")).alias("text_id"))
    found = rows.join(texts.select("text_id", *numbers, "groups_sha256"), "text_id", "left")
    shown = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers]
    return found.select(key, *shown, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
