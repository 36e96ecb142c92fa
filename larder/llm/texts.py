"""Running a Python function over a text column, and numbering its words.

``map_texts`` streams Arrow batches through a function that sees a few hundred
texts at a time. ``WordTable`` remembers what was worked out for each distinct
word, so costly measures run once per word and not once per occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TEXTS_AT_ONCE = 256
SLICE_CHARS = 1 << 20
SPACE = re.compile(r"[ \t-\r]")


def map_texts(
    rows: DataFrame,
    keep: list[str],
    added: str,
    make: Callable[[], Callable[[list[str]], list]],
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns with ``added`` columns worked out from each text.

    ``make`` is called once per task and returns a function from a list of
    texts to one array per added column. A null text counts as empty.
    """
    source = rows.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    new = StructType.fromDDL(added)
    schema = StructType([*rows.select(*keep).schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = function(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], *(pa.array(c) if not isinstance(c, pa.Array) else c for c in columns)],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def slices(text: str) -> Iterator[str]:
    """A long text in pieces of about a million characters, cut at white space."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = SPACE.search(text, start + SLICE_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordTable(dict):
    """Numbers distinct words (UTF-8) and keeps one row of measures for each.

    ``measure`` turns a list of new words into an array with a row per word.
    The table starts afresh once it holds ``limit`` words, which bounds its
    memory whatever the vocabulary.
    """

    def __init__(self, measure: Callable[[list[bytes]], np.ndarray], limit: int = 400_000):
        super().__init__()
        self._measure = measure
        self._limit = limit
        self._fresh: list[bytes] = []
        self._rows: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self._fresh.append(word)
        return number

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, where each text ends, and the measures.

        The measures have a row per word number. Words are runs of characters
        other than ASCII white space.
        """
        if len(self) > self._limit:
            self.clear()
            self._rows = None
        found, ends, total = [], [], 0
        for text in texts:
            for part in slices(text):
                numbers = np.fromiter(map(self.__getitem__, part.encode().split()), np.int64)
                found.append(numbers)
                total += len(numbers)
            ends.append(total)
        if self._fresh:
            rows = self._measure(self._fresh)
            self._rows = rows if self._rows is None else np.concatenate([self._rows, rows])
            self._fresh = []
        numbers = np.concatenate(found) if found else np.zeros(0, np.int64)
        return numbers, np.array(ends, np.int64), self._rows


def sums_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text; zero for a text without any."""
    shape = (1, *values.shape[1:])
    running = np.concatenate([np.zeros(shape), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[ends] - running[np.concatenate([[0], ends[:-1]])]
