"""Quality scores from learned subword embeddings.

A document is the mean of the vectors of its words and of their character
n-grams, all kept in one hashed table; a softmax layer turns that mean into
the probability of each class. Table and layer are learned together by
stochastic gradient descent on a bounded sample of labelled documents.

At scoring time both steps are linear up to the softmax, so a word's share in
the result is worked out once per distinct word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from larder.llm.samples import sample_per_label, sampled_texts
from larder.llm.texts import WordTable, map_texts, sums_by_text

BUCKETS = 1 << 17
DIMENSIONS = 12
NGRAMS = (3, 4)
PER_LABEL = 1500
#: Words whose features are worked out together in training.
WORDS_AT_ONCE = 20_000
EPOCHS = 5
RATE = 0.5
#: The bucket of a word that repeats the one before it.
REPEAT = BUCKETS
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which word each feature belongs to, and its bucket.

    Features are the word between ``<`` and ``>`` and its byte n-grams.
    """
    parts = [b"<" + w + b">" for w in words]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(parts)), lengths)
    place = np.arange(len(data)) - starts[owner]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max(initial=1)), MIX | np.uint64(1), np.uint64))
        whole = np.add.reduceat(data * powers[place], starts) if len(parts) else data
        owners, hashes = [np.arange(len(parts))], [whole * MIX]
        for n in NGRAMS:
            fits = np.flatnonzero(place + n <= lengths[owner])
            code = np.full(len(fits), n, np.uint64)
            for k in range(n):
                code = (code * np.uint64(257)) + data[fits + k]
            owners.append(owner[fits])
            hashes.append(code * MIX)
    mixed = np.concatenate(hashes)
    mixed ^= mixed >> np.uint64(29)
    return np.concatenate(owners), ((mixed * MIX) >> np.uint64(64 - 17)).astype(np.int64)


@dataclass
class QualityModel:
    """``pull`` has each bucket's share in the log-odds of label 1; ``bias`` is added."""

    pull: np.ndarray
    bias: float

    def measure(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its features' shares and their number."""
        owner, bucket = word_features(words)
        return np.stack(
            [np.bincount(owner, self.pull[bucket], len(words)), np.bincount(owner, minlength=len(words))], axis=1
        ).astype(np.float32)

    def score(self, numbers: np.ndarray, ends: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
        if rows is None:
            return np.full(len(ends), 1 / (1 + np.exp(-self.bias)))
        again = repeats(numbers, ends)
        total = sums_by_text(rows[numbers], ends)
        twice = sums_by_text(again.astype(np.float64), ends)
        words = np.diff(ends, prepend=0)
        pulled = total[:, 0] + twice * self.pull[REPEAT] * REPEAT_WEIGHT
        odds = pulled / np.maximum(1, total[:, 1] + twice * REPEAT_WEIGHT) + self.bias
        return np.where(words > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1 / (1 + np.exp(-self.bias)))


#: A repeated word counts as this many features, about as many as a word has.
REPEAT_WEIGHT = 8.0


def repeats(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word is the same as the one before it in its text."""
    same = np.zeros(len(numbers), bool)
    same[1:] = numbers[1:] == numbers[:-1]
    same[ends[:-1][ends[:-1] < len(numbers)]] = False
    return same


def _buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words in a row, and where those of each word start, and the last ones end."""
    found, sizes = [], []
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words[start : start + WORDS_AT_ONCE]
        owner, bucket = word_features(some)
        found.append(bucket[np.argsort(owner, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owner, minlength=len(some)))
    return np.concatenate([np.zeros(0, np.int32), *found]), np.cumsum(np.concatenate([[0], *sizes])).astype(np.int64)


def fit(texts: list[str], labels: list[int], seed: int = 1) -> QualityModel:
    """Learn table and softmax layer by stochastic gradient descent.

    With fewer than two classes there is nothing to tell apart: every document
    then scores the share of label 1 in the sample, a half if there is none.
    """
    target = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        share = 0.5 if not labels else 0.99 if target[0] else 0.01
        return QualityModel(np.zeros(BUCKETS + 1, np.float32), float(np.log(share / (1 - share))))
    table = WordTable(lambda words: np.zeros((len(words), 1), np.int8), limit=1 << 62)
    numbers, ends, _ = table.look_up(texts)
    bucket, first = _buckets(list(table))
    again = repeats(numbers, ends)

    documents = []
    for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
        words, times = np.unique(numbers[begin:end], return_counts=True)
        size = first[words + 1] - first[words]
        at = np.repeat(first[words] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        weights = np.bincount(bucket[at], np.repeat(times, size), BUCKETS + 1)
        weights[REPEAT] = REPEAT_WEIGHT * again[begin:end].sum()
        used = np.flatnonzero(weights)
        documents.append((used.astype(np.int32), (weights[used] / max(1, weights.sum())).astype(np.float32)))

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    weight = len(target) / (2 * np.bincount(target, minlength=2))
    steps, step = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(documents)):
            used, shares = documents[k]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[used]
            out = np.exp((logits := mean @ layer + bias) - logits.max())
            error = out / out.sum()
            error[target[k]] -= 1
            error *= np.float32(weight[target[k]])
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # a feature's step follows its share in the document; the number of features makes up for the mean
            vectors[used] -= (rate * len(used) ** 0.5) * shares[:, None] * back
    pull = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(pull.astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", per_label: int = PER_LABEL) -> QualityModel:
    """Fit on about ``per_label`` documents of each label (1,500 unless said otherwise)."""
    chosen = sample_per_label(labels, key, label, per_label)
    return fit(*sampled_texts(docs, chosen, key, label))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The ``keep`` columns and the score under ``name``, 0 to 1: how likely label 1 is.

    Every whole text is scored. Null, empty and blank texts all get the
    model's prior.
    """

    def make():
        table = WordTable(model.measure)
        return lambda texts: [model.score(*table.look_up(texts))]

    return map_texts(docs, keep, f"{name} double", make)
