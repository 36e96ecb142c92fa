"""Quality rules with limits that each language and source sets for itself.

A document is measured: how much of it is symbols, repeated lines, repeated
wording, and how long its words are. Quantile sketches of these measures are
kept per language and source. A document fails if it lies far outside what is
usual in its own group. Sketches merge, so groups too small to say what is
usual take the limits of their language, or of all documents.

A source full of junk would make junk usual. So no limit is above the middle
one of all sources of the language, which a single source cannot raise.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import map_texts
from larder.llm.work_tables import stored

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: A limit lies this many times the middle half's width beyond its edge, and the slack further out.
SPREAD = 4.0
SLACK = {"symbol_share": 0.03, "dup_line_share": 0.5, "repeat_share": 0.3, "word_length": 4.0}
LEAST_DOCS = 100


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of three that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    known = _Numbers()
    line = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    pairs = line[:-1] * len(known) + line[1:]
    if len(known) > 1 << 20:  # three numbers would not fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(known) + line[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(starts)] |= starts
    return int(inside.sum())


def count_text(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(data.count(x) for x in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the counts of each whole text; zeros for a null one."""

    def run(texts: list[str]) -> list[np.ndarray]:
        return list(np.array([count_text(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T.copy())

    return map_texts(docs, keep, ", ".join(f"{c} long" for c in COUNTS), lambda: run)


def measures() -> dict[str, Column]:
    """What the adaptive limits look at; null for a text without words."""
    words, lines = (F.nullif(F.col(c), F.lit(0)) for c in ("n_words", "n_lines"))
    return {
        "symbol_share": F.col("n_symbols") / F.nullif(F.col("word_chars"), F.lit(0)),
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def _limit(sketch: str, slack: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, high + SPREAD * (high - low) + slack)


def adaptive_limits(measured: DataFrame, language: str, source: str) -> DataFrame:
    """For each language and source, the greatest value of each measure that passes.

    A language with one source of some size is held to the middle limits of
    all groups instead, except for the length of words.
    """
    sketches = measured.groupBy(language, source).agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK]
    )
    sketches = stored(sketches, "quantile-sketches")  # they draw random numbers, and are read several times
    merged = [
        F.sum("docs").alias("docs"),
        F.count_if(F.col("docs") >= LEAST_DOCS).alias("sources"),
        *[F.kll_merge_agg_double(m).alias(m) for m in SLACK],
        # of an even number of limits, the lower one in the middle
        *[F.percentile_approx(F.when(F.col("docs") >= LEAST_DOCS, _limit(m, s)), 0.5).alias(f"middle_{m}") for m, s in SLACK.items()],
    ]
    by_language = sketches.groupBy(F.col(language).alias("__language")).agg(*merged)
    middle = [f"middle_{m}" for m in SLACK]
    overall = sketches.agg(*merged).select(*[_limit(m, s).alias(m) for m, s in SLACK.items()], *middle).first()

    def bound(m: str) -> Column:
        # word lengths differ between languages, so other languages say nothing about them
        others = F.lit(None if m == "word_length" else overall[f"middle_{m}"]).cast("double")
        return F.when(F.col("sources") > 1, F.col(f"middle_{m}")).otherwise(others)

    of_language = by_language.select(
        "__language",
        *[
            F.when(F.col("docs") >= LEAST_DOCS, _limit(m, s)).otherwise(F.lit(overall[m]).cast("double")).alias(f"__{m}")
            for m, s in SLACK.items()
        ],
        *[bound(m).alias(f"bound_{m}") for m in SLACK],
    )
    return sketches.join(of_language, F.col(language).eqNullSafe(F.col("__language"))).select(
        F.col(language).alias("__language"),
        F.col(source).alias("__source"),
        *[
            F.least(F.when(F.col("docs") >= LEAST_DOCS, _limit(m, s)).otherwise(F.col(f"__{m}")), f"bound_{m}").alias(f"max_{m}")
            for m, s in SLACK.items()
        ],
    )


def judge_quality(docs: DataFrame, key: str = "doc_id", language: str = "lang", source: str = "source") -> DataFrame:
    """``key``, the counts, ``base_failed``, and ``kept``.

    The base rules are the same for all: at least 50 words, and at most half
    of them in repeated wording. ``kept`` also needs every measure within the
    limits of the document's group; null languages and sources are groups too.
    Null, empty and blank texts fail the base rules. Repeated rows are judged
    one by one.
    """
    counted = stored(text_counts(docs, [key, language, source]), "text-counts")
    measured = counted.withColumns({f"{m}": c for m, c in measures().items()})
    limits = adaptive_limits(measured, language, source)
    joined = measured.join(
        limits, F.col(language).eqNullSafe(F.col("__language")) & F.col(source).eqNullSafe(F.col("__source")), "left"
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for m in SLACK:
        usual &= F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return joined.select(key, *COUNTS, base_failed.alias("base_failed"), (~base_failed & usual).alias("kept"))
