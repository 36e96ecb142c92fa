"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Three letters in a
row are bound into one vector: the first letter's vector shifted by two
places, the second's by one, and the third's as it is, multiplied place by
place. A text's profile is the sum over its trigrams; a language's prototype
is the sum over sample texts. A document gets the language whose prototype
has the greatest cosine with its profile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from larder.llm.samples import sample_per_label, sampled_texts
from larder.llm.texts import map_texts

DIMENSIONS = 1024
PER_LANGUAGE = 1000
#: Letters share this many vectors; the first stands for whatever parts words.
LETTERS = 128
#: Different trigrams whose vectors are in memory together.
KINDS_AT_ONCE = 4096
CHUNK_CHARS = 1 << 19
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """For each code point of the first plane, the number of its letter's vector; 0 if it is none."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            table[code] = 1 + ord(letter.lower()[0]) % (LETTERS - 1)
    return table


_LETTER = _letter_table()


def letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    found = _LETTER[codes & 0xFFFF]
    beyond = codes >= len(_LETTER)
    if beyond.any():
        # letters beyond the first plane belong to scripts that are rare here and share one vector
        kinds, place = np.unique(codes[beyond], return_inverse=True)
        found[beyond] = np.array([chr(c).isalpha() for c in kinds], np.uint8)[place]
    return found


@dataclass
class LanguageModel:
    names: list[str]
    prototypes: np.ndarray
    seed: int = 7

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self._vectors = rng.choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))

    def profiles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's profile, and whether it has a letter."""
        found = np.zeros((len(texts), DIMENSIONS), np.float32)
        known = np.zeros(len(texts), bool)
        group, size = [], 0
        for k, text in enumerate(texts):
            for start in range(0, max(1, len(text)), CHUNK_CHARS):
                # parts of a long text overlap by two letters, so that no trigram is lost
                part = letters(text[max(0, start - 2) : start + CHUNK_CHARS])
                group.append((k, part))
                size += len(part)
                if size >= CHUNK_CHARS:
                    self._add(group, found, known)
                    group, size = [], 0
        self._add(group, found, known)
        return found, known

    def _add(self, group: list[tuple[int, np.ndarray]], found: np.ndarray, known: np.ndarray) -> None:
        if not group:
            return
        gap = np.zeros(2, np.uint8)
        line = np.concatenate([x for _, part in group for x in (part, gap)]).astype(np.int32)
        owner = np.repeat(np.arange(len(group)), [len(part) + 2 for _, part in group])
        codes = (line[:-2] * LETTERS + line[1:-1]) * LETTERS + line[2:]
        used = np.flatnonzero(codes)
        present = np.zeros(LETTERS**3, bool)
        present[codes[used]] = True
        kinds = np.flatnonzero(present)
        if not len(kinds):
            return
        place = np.zeros(LETTERS**3, np.int32)
        place[kinds] = np.arange(len(kinds))
        where, owner = place[codes[used]], owner[:-2][used]
        if len(kinds) > KINDS_AT_ONCE:  # scripts with thousands of letters
            order = np.argsort(where, kind="stable")
            where, owner = where[order], owner[order]
        sums = np.zeros((len(group), DIMENSIONS), np.float32)
        for first in range(0, len(kinds), KINDS_AT_ONCE):
            some = kinds[first : first + KINDS_AT_ONCE]
            start, stop = (0, len(where)) if len(some) == len(kinds) else np.searchsorted(where, [first, first + len(some)])
            cells = owner[start:stop] * len(some) + where[start:stop] - first
            counts = np.bincount(cells, minlength=len(group) * len(some)).reshape(len(group), len(some)).astype(np.float32)
            a, b, c = some // LETTERS**2, some // LETTERS % LETTERS, some % LETTERS
            bound = np.roll(self._vectors, 2, axis=1)[a] * np.roll(self._vectors, 1, axis=1)[b] * self._vectors[c]
            sums += counts @ bound.astype(np.float32)
        for row, (k, part) in enumerate(group):
            found[k] += sums[row]
            known[k] |= bool(part.any())

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        profiles, known = self.profiles(texts)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosine = profiles @ self.prototypes.T / np.maximum(1e-9, np.linalg.norm(profiles, axis=1))[:, None]
        best = cosine.argmax(axis=1)
        score = np.where(known, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0).astype(np.float64)
        return [self.names[k] if there else UNKNOWN for k, there in zip(best, known, strict=True)], score


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Bundle each language's sample into its prototype; every text counts the same."""
    names = sorted(set(languages))
    model = LanguageModel(names, np.zeros((len(names), DIMENSIONS), np.float32))
    sums = np.zeros((len(names), DIMENSIONS))
    for start in range(0, len(texts), 256):
        profiles, known = model.profiles(texts[start : start + 256])
        lengths = np.maximum(1e-9, np.linalg.norm(profiles, axis=1))[:, None]
        rows = [names.index(x) for x in languages[start : start + 256]]
        np.add.at(sums, rows, profiles / lengths * known[:, None])
    sums /= np.maximum(1e-9, np.linalg.norm(sums, axis=1))[:, None]
    model.prototypes = sums.astype(np.float32)
    return model


def train(docs: DataFrame, language: str = "lang", key: str = "doc_id", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language (1,000 unless said otherwise)."""
    chosen = sample_per_label(docs.select(key, language), key, language, per_language)
    return fit(*sampled_texts(docs.drop(language), chosen, key, language))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``, the cosine with that language.

    A text that is null or has no letter is ``und`` with score 0. Of languages
    with equal cosines the first by name is taken.
    """
    return map_texts(docs, keep, "lang_pred string, score double", lambda: model.predict)
