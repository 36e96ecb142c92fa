"""Ranked lexical search of many queries over all documents, term at a time.

Every document keeps how often it holds each term that a query asks for.
Tasks then score their documents a block at a time. For a query they go
through its terms from the rarest to the commonest, and add what a term is
worth to the documents that hold it. Once the terms still to come cannot lift a
document from nothing to the score of the ``k``-th best so far, no document is
added any more; those there are still get the exact worth of each later term.

Only the best ``k`` documents of a block leave a task, so what is ranked at the
end does not grow with the length of the lists.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.texts import WordTable, map_texts
from larder.llm.work_tables import stored

#: Queries are answered together until they ask for about this many terms.
TERMS_AT_ONCE = 250_000
#: Documents and terms of documents that a block holds, more or less.
BLOCK_DOCUMENTS, BLOCK_TERMS = 65_536, 4_000_000
#: ASCII letters (lower-cased) and digits stay, as do all bytes of other characters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_terms(text: str) -> str:
    """The text's terms with spaces between them."""
    return text.encode().translate(TERM_BYTES).decode()


def asked_terms(queries: DataFrame, query: str) -> DataFrame:
    """``query``, ``term`` and ``times``: how often each query holds each of its terms."""

    def count(texts: list[str]) -> list[pa.Array]:
        found = [Counter(plain_terms(t).split()) for t in texts]
        return [pa.array([list(c) for c in found]), pa.array([list(c.values()) for c in found])]

    counted = map_texts(queries, [query], "terms array<string>, times array<long>", lambda: count)
    each = counted.select(query, F.explode(F.arrays_zip("terms", "times")).alias("t"))
    return each.groupBy(query, F.col("t.terms").alias("term")).agg(F.sum("t.times").alias("times"))


def term_lists(docs: DataFrame, key: str, vocabulary: list[str]) -> DataFrame:
    """``key``, ``size`` (terms with repeats), and the asked ``terms`` by number with their ``times``."""

    def make():
        numbers, width = {t.encode(): k for k, t in enumerate(vocabulary)}, max(1, len(vocabulary))
        table = WordTable(lambda words: np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words)))

        def count(texts: list[str]) -> list[pa.Array]:
            words, ends, asked = table.look_up([plain_terms(t) for t in texts])
            sizes = np.diff(ends, prepend=0)
            text = np.repeat(np.arange(len(texts)), sizes)
            term = asked[words] if len(words) else words
            pairs, times = np.unique(text[term >= 0] * width + term[term >= 0], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * width).astype(np.int32)
            terms = pa.ListArray.from_arrays(cuts, pa.array((pairs % width).astype(np.int32)))
            return [pa.array(sizes), terms, pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))]

        return count

    return map_texts(docs, [key], "size long, terms array<int>, times array<int>", make)


class Scorer:
    """Scores blocks of documents for a group of queries."""

    def __init__(self, asked: pa.Table, weights: np.ndarray, documents: int, terms: int, k: int):
        order = np.lexsort([-weights[asked.column("number").to_numpy()], asked.column("query").to_numpy()])
        query, number, times = (asked.column(c).to_numpy()[order] for c in ("query", "number", "times"))
        cuts = np.flatnonzero(np.diff(query, prepend=-1, append=-1))
        self._queries = [(query[a], number[a:b], times[a:b] * weights[number[a:b]]) for a, b in zip(cuts, cuts[1:])]
        self._documents, self._terms, self._k = documents, terms, k
        self._best = {q: np.zeros(k, np.int64) for q, _, _ in self._queries}

    def top(self, sizes: np.ndarray, cuts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
        """Query, documents by place and their scores, for each query that has any.

        Documents that earlier blocks leave no place for are not given.
        """
        lengths, of = np.unique(sizes, return_inverse=True)
        spread = np.array([100 - 75 + 75 * int(n) * self._documents // max(1, self._terms) for n in lengths], np.int64)[of]
        document = np.repeat(np.arange(len(sizes)), np.diff(cuts))
        times = times.astype(np.int64)
        worth = 1_000_000_000 * times // (1000 * times + 8 * spread[document])
        order = np.argsort(terms, kind="stable")
        terms, document, worth = terms[order], document[order], worth[order]
        starts = np.searchsorted(terms, np.arange(max(terms[-1:], default=-1) + 2))
        most = np.maximum.reduceat(worth, starts[:-1]) if len(starts) > 1 else worth[:0]
        for query, numbers, weights in self._queries:
            here = numbers < len(starts) - 1
            here[here] = starts[numbers[here]] < starts[numbers[here] + 1]
            if not here.any():
                continue
            numbers, weights = numbers[here], weights[here]
            lists = [(document[starts[n] : starts[n + 1]], worth[starts[n] : starts[n + 1]]) for n in numbers]
            found, scores = self._search(len(sizes), lists, weights, weights * most[numbers], self._best[query])
            if len(found):
                self._best[query] = np.sort(np.concatenate([self._best[query], scores]))[-self._k :]
                yield query, found, scores

    def _search(self, size: int, lists: list, weights: np.ndarray, bounds: np.ndarray, best: np.ndarray) -> tuple:
        """Places and scores of the best documents; ``bounds`` is the most each term can add."""
        scores = np.zeros(size, np.int64)
        to_come = bounds[::-1].cumsum()[::-1]
        kept = None
        for j, ((document, worth), weight) in enumerate(zip(lists, weights, strict=True)):
            if kept is None and j:
                least = best[0]
                if to_come[j] < to_come[0] - to_come[j] and size >= self._k:
                    least = max(least, np.partition(scores, -self._k)[-self._k])
                if to_come[j] < least:
                    kept = np.flatnonzero(scores)
            if kept is None:
                scores[document] += weight * worth
            else:
                at = np.minimum(np.searchsorted(document, kept), len(document) - 1)
                held = document[at] == kept
                scores[kept[held]] += weight * worth[at[held]]
        found = np.flatnonzero(scores > 0)
        if len(found) > self._k:
            last = np.partition(scores[found], -self._k)[-self._k]
            better = found[scores[found] > last]
            found = np.sort(np.concatenate([better, found[scores[found] == last][: self._k - len(better)]]))
        found = found[scores[found] >= best[0]]
        return found, scores[found]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they make a block."""
    held, rows, terms = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, terms = rows + batch.num_rows, terms + len(batch.column(2).flatten())
        if rows >= BLOCK_DOCUMENTS or terms >= BLOCK_TERMS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows, terms = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _answer(docs: DataFrame, asked: DataFrame, key: str, query: str, k: int) -> DataFrame:
    """The best documents of each task for one group of queries."""
    table = asked.toArrow().combine_chunks()
    vocabulary = table.column("term").unique()
    names = table.column(query).unique()
    lists = stored(term_lists(docs, key, vocabulary.to_pylist()), "search-terms")
    totals = lists.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = lists.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    numbered = pa.table(
        {
            "query": pc.index_in(table.column(query), names),
            "number": pc.index_in(table.column("term"), vocabulary),
            "times": table.column("times"),
        }
    )
    names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
    schema = StructType([asked.schema[query], lists.schema[key], *StructType.fromDDL("score long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(numbered, weights, totals[0], totals[1], k)
        for block in _blocks(batches):
            block = block.take(pc.sort_indices(block.column(0)))  # of equal scores the first key counts
            keys, terms = block.column(0).combine_chunks(), block.column(2).combine_chunks()
            times = block.column(3).combine_chunks().flatten().to_numpy()
            cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())])
            for number, found, scores in scorer.top(block.column(1).to_numpy(), cuts, terms.flatten().to_numpy(), times):
                name = names.take(pa.array(np.full(len(found), number)))
                yield pa.RecordBatch.from_arrays([name, keys.take(pa.array(found)), pa.array(scores)], names=schema.names)

    return lists.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query.

    Columns: ``query``, ``rank`` (from 1), ``key`` and ``score``. Of equal
    scores the smaller key comes first, a null one last. Terms are runs of
    letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    document without terms (null, empty) is in no result and plays no part in
    the averages. Rows of ``queries`` with one id, null too, make one query;
    one without terms has no result. Repeated documents are ranked each by
    itself. Other columns of both tables are not looked at.
    """
    asked = stored(asked_terms(queries, query), "search-queries")
    groups = max(1, -(-asked.count() // TERMS_AT_ONCE))
    group = F.pmod(F.xxhash64(query), F.lit(groups))
    found = [_answer(docs, asked.where(group == g), key, query, k) for g in range(groups)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy(query).orderBy(F.desc("score"), F.asc_nulls_last(key))
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(query, "rank", key, "score")
