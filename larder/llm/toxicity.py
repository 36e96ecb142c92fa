"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on what
toxic text says besides. A window of text that the toxic dictionary shortens
more than the ordinary one is a hit. How many hits a document of its length
may have before it counts as toxic is calibrated on labelled documents that
neither dictionary has seen.

The toxic dictionary also holds the ordinary one's content, at the same
distance from the window. So both shorten ordinary text alike, and any
difference in length comes from toxic content alone.

A window is one word, set down ``REPEATS`` times: a single word is too short
for zstandard to compress at all. Windows recur, so each is compressed once
and not once per occurrence.

Some scripts put no spaces between words, and words can be joined by other
characters. Such runs are taken apart into several windows, so that all of a
text is compared.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from larder.llm.samples import sample_per_label, sampled_texts
from larder.llm.texts import WordTable, map_texts, sums_by_text

PER_LABEL = 2000
WORDS_KEPT = 1_000_000
REPEATS = 4
TOXIC_BYTES, ORDINARY_BYTES = 2048, 16384
#: A toxic window follows this many different words, and is this many times as usual as in ordinary text.
NEIGHBOURS, RATIO = 6, 8
#: Saved bytes from which a window is a hit; each gives the calibration one count.
HITS = (1, 2, 3)
#: A longer word, in bytes, is taken apart; what can't be parted becomes windows of so many characters, half overlapping.
LONGEST = 48
#: Scripts without spaces: of ideographs and kana two make a window, of South East Asian letters four.
IDEOGRAPHS = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
#: Punctuation, and spaces other than ASCII ones.
PARTING = r"\s!-/:-@\[-`{-\u00bf\u200b\u2010-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20"
SPACELESS = re.compile(f"[{IDEOGRAPHS}{UNSPACED}]")
RUNS = re.compile(f"([{IDEOGRAPHS}]+)|([{UNSPACED}]+)|([^{IDEOGRAPHS}{UNSPACED}{PARTING}]+)")


def _parameters() -> zstandard.ZstdCompressionParameters:
    """Settings whose tables cover the whole dictionary: content that they miss can't shorten a window."""
    return zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=3,
        window_log=20,
        hash_log=18,
        chain_log=20,
        search_log=6,
    )


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=_parameters())
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=_parameters())


def _train(windows: dict[bytes, int], size: int) -> bytes:
    """Content of a dictionary trained on windows, each as often as it counts.

    Too few windows to train on are set down as they are.
    """
    samples = [b" " + w + b" " for w in sorted(windows) for _ in range(windows[w])]
    np.random.default_rng(1).shuffle(samples)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(b" " + w + b" " for w in sorted(windows, key=windows.get))[-size:]


def windows_of(word: bytes) -> list[bytes]:
    """The word itself, or the windows that a long one or one in a script without spaces is taken apart into."""
    if len(word) <= LONGEST and (word.isascii() or not SPACELESS.search(word.decode())):
        return [word]
    found = []
    for run in RUNS.finditer(word.decode()):
        part = run[0]
        if run.lastindex == 3 and len(part.encode()) <= LONGEST:
            found.append(part.encode())
            continue
        size, step = ((2, 1), (4, 1), (LONGEST, LONGEST // 2))[run.lastindex - 1]
        found += [part[k : k + size].encode() for k in range(0, max(1, len(part) - size + step), step)]
    return found or [word[k : k + LONGEST] for k in range(0, len(word), LONGEST)]  # punctuation alone


class _Windows(dict):
    def __missing__(self, word: bytes) -> list[bytes]:
        found = self[word] = windows_of(word)
        return found


def neighbours(texts: list[str]) -> dict[bytes, int]:
    """For each word, how many different words it follows.

    Passages that are copied from text to text add nothing here.
    """
    before: dict[bytes, set] = defaultdict(set)
    windows = _Windows()
    for text in texts:
        words = [w for word in text.lower().encode().split() for w in windows[word]]
        for last, word in zip([b"", *words], words):
            before[word].add(last)
    return {word: len(found) for word, found in before.items()}


@lru_cache(maxsize=1)
def _table(toxic: bytes, ordinary: bytes) -> WordTable:
    """Words compared so far; a Python worker keeps them from task to task."""
    return WordTable(ToxicityModel(toxic, ordinary, np.zeros(0)).saved(), limit=WORDS_KEPT)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def saved(self):
        """A function giving for each word its hits at each level, and how many windows it has."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def saving(window: bytes) -> int:
            window = b" " + (window + b" ") * REPEATS
            return len(ordinary.compress(window)) - len(toxic.compress(window))

        recurring = lru_cache(maxsize=200_000)(saving)

        def measure(words: list[bytes]) -> np.ndarray:
            windows = [windows_of(w) for w in words]
            less = [saving(w) if v == [w] else 0 for w, v in zip(words, windows, strict=True)]
            rows = np.ones((len(words), len(HITS) + 1), np.int32)
            rows[:, :-1] = np.array(less)[:, None] >= np.array(HITS)
            for k, (word, several) in enumerate(zip(words, windows, strict=True)):
                if several != [word]:
                    saved = np.fromiter(map(recurring, several), np.int64)
                    rows[k] = [*(np.count_nonzero(saved >= least) for least in HITS), len(several)]
            return rows

        return measure

    def features(self, table: WordTable, texts: list[str]) -> np.ndarray:
        numbers, ends, rows = table.look_up([t.lower() for t in texts])
        if rows is None:
            return np.zeros((len(texts), 2 * len(HITS) + 1))
        sums = sums_by_text(rows[numbers], ends)
        hits, words = sums[:, :-1], sums[:, -1:]
        return np.concatenate([np.log1p(hits), np.log1p(1000 * hits / np.maximum(words, 50)), np.log1p(words) / 5], axis=1)

    def score(self, table: WordTable, texts: list[str]) -> np.ndarray:
        odds = self.features(table, texts) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train both dictionaries on four fifths of the texts, the thresholds on the rest.

    With one class only, every document scores the share of label 1.
    """
    part = np.arange(len(texts)) % 5
    toxic = neighbours([t for t, y, k in zip(texts, labels, part, strict=True) if y and k])
    usual = neighbours([t for t, y, k in zip(texts, labels, part, strict=True) if not y and k])
    sizes = [max(1, sum(1 for y, k in zip(labels, part, strict=True) if k and bool(y) == side)) for side in (True, False)]
    telling = {
        w: n for w, n in toxic.items() if n >= NEIGHBOURS and n / sizes[0] > RATIO * (usual.get(w, 0) + 0.5) / sizes[1]
    }
    ordinary, extra = _train(usual, ORDINARY_BYTES), _train(telling, TOXIC_BYTES)
    model = ToxicityModel(extra + ordinary, ordinary, np.zeros(2 * len(HITS) + 2))
    # ordinary windows that are still hits go into the content that both share
    words = sorted(usual, key=usual.get)
    hits = model.saved()(words)[:, 0] > 0 if words else np.zeros(0, bool)
    hard = b" ".join(b" " + w + b" " for w, hit in zip(words, hits, strict=True) if hit)
    model = ToxicityModel(extra + hard + ordinary, hard + ordinary, model.weights)

    held = [(t, y) for t, y, k in zip(texts, labels, part, strict=True) if not k]
    if len({y for _, y in held}) < 2:
        share = 0.5 if not labels else 0.01 + 0.98 * sum(map(bool, labels)) / len(labels)
        model.weights[0] = np.log(share / (1 - share))
        return model
    inputs = model.features(WordTable(model.saved()), [t for t, _ in held])
    model.weights = logistic(inputs, np.array([y for _, y in held], float))
    return model


def logistic(inputs: np.ndarray, target: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first is the constant."""
    x = np.concatenate([np.ones((len(inputs), 1)), inputs], axis=1)
    w = np.zeros(x.shape[1])
    keep = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + keep @ w
        curve = (x * (p * (1 - p))[:, None]).T @ x + keep
        w -= np.linalg.solve(curve, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit on about ``per_label`` documents of each label (2,000 unless said otherwise)."""
    chosen = sample_per_label(labels, key, label, per_label)
    return fit(*sampled_texts(docs, chosen, key, label))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score``, 0 to 1: how likely the text is toxic.

    Every word of every text is compared. A null, empty or blank text has no
    hits and gets the score of such a text.
    """

    def make():
        table = _table(model.toxic, model.ordinary)
        return lambda texts: [model.score(table, texts)]

    return map_texts(docs, keep, "score double", make)
