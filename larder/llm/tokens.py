"""Token ids of whole texts, worked out once per distinct word.

Byte-level BPE never merges across the words its splitting pattern finds. So
a text's ids are those of its words in a row, and the tokenizer is only asked
about words that a Python worker has not met yet.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

WORDS_KEPT = 900_000
#: A space between two characters that are not white space always starts a word.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: White space beside blanks and line ends, and the pairs of those two.
OTHER_SPACES = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
RUNS = ("  ", "\n\n", " \n", "\n ", *OTHER_SPACES)
MARKS = ".,"
#: One word to every splitting pattern; the model can be asked about it directly.
LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for what follows 255.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class TextEncoder(dict):
    """Maps a word with the space before it (the key leaves the space out) to its number."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        self._by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not parts["normalizer"]
        )
        names = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self._added = re.compile("|".join(names)) if names else None
        self._reset()

    @property
    def vocabulary(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _reset(self) -> None:
        self.clear()
        self._fresh: list[str] = []
        self._flat = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Drop the words met once, and the rarest of the others if they still fill half the table."""
        least = max(2, int(np.partition(self._uses, -WORDS_KEPT // 2)[-WORDS_KEPT // 2]) + 1)
        kept = np.flatnonzero(self._uses >= least)
        words = np.array([None, *self], object)[1:][kept]  # a word's place is its number
        flat, sizes = self._gather(kept), self._sizes[kept]
        self._reset()
        self.update(zip(words, range(len(words)), strict=True))
        self._flat, self._sizes, self._starts = flat, sizes, np.cumsum(sizes) - sizes
        self._uses = np.zeros(len(kept), np.int32)

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, in a row."""
        sizes = self._sizes[numbers]
        ends = np.cumsum(sizes)
        return self._flat[np.repeat(self._starts[numbers] - (ends - sizes), sizes) + np.arange(sizes.sum())]

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self._fresh.append(word[0] if isinstance(word, tuple) else " " + word)
        return number

    def _learn(self) -> None:
        """Ask for the new words; one that ends in a comma or stop is asked about without it."""
        bare = {w[:-1] if w[-1:] in MARKS and w[-2:-1].isalpha() else w for w in self._fresh}
        found, asked = {}, [*MARKS]
        for word in bare:
            if self._by_word and LETTERS.fullmatch(word):
                spelled = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                found[word] = [t.id for t in self._model.tokenize(spelled)]
            else:
                asked.append(word)
        encoded = self._tokenizer.encode_batch_fast(asked, add_special_tokens=False)
        found |= {w: e.ids for w, e in zip(asked, encoded, strict=True)}
        ids = [found[w] if w in bare else found[w[:-1]] + found[w[-1]] for w in self._fresh]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._starts = np.concatenate([self._starts, len(self._flat) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._flat = np.concatenate([self._flat, np.array([i for x in ids for i in x], np.uint32)])
        self._fresh = []

    def encode(self, texts: list[str], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; ``end`` is added to each text."""
        if len(self) > WORDS_KEPT:
            self._forget()
        numbers, counts = [], []
        close = np.array([] if end is None else [self._end(end)], np.int64)
        for text in texts:
            rest: list[str] = []
            if not text:
                first = []
            elif not self._by_word or (self._added and self._added.search(text)):
                first = [self[(text,)]]
            else:
                start, *rest = BREAK.split(text) if any(x in text for x in RUNS) else text.split(" ")
                first = [self[(start,)]]
            numbers += [np.array(first, np.int64), np.fromiter(map(self.__getitem__, rest), np.int64, len(rest)), close]
            counts.append(len(first) + len(rest) + len(close))
        if self._fresh:
            self._learn()
        found = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        uses = np.bincount(found, minlength=len(self)).astype(np.int32)
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        at = np.concatenate([[0], np.cumsum(self._sizes[found])])[np.cumsum([0, *counts])]
        return self._gather(found), np.diff(at)

    def _end(self, token: int) -> int:
        """A word that stands for one given token id."""
        key = (token, "end")
        if key not in self:
            if self._fresh:
                self._learn()
            dict.__setitem__(self, key, len(self))
            self._starts = np.append(self._starts, len(self._flat))
            self._sizes = np.append(self._sizes, 1)
            self._flat = np.append(self._flat, np.uint32(token))
        return self[key]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer definition; a Python worker keeps it from task to task."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
