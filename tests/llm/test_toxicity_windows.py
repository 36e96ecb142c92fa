"""Toxicity of text whose words are not parted by ASCII white space."""

from __future__ import annotations

import random

import pytest

from larder.llm.texts import WordTable
from larder.llm.toxicity import fit, windows_of


def _made_up(letters: str, sizes: tuple[int, int], joined: str):
    """Made-up texts, with stand-ins for toxic words in every second one."""
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices(letters, k=rng.randint(*sizes)))

    usual, toxic = [word() for _ in range(400)], [word() for _ in range(8)]

    def text(bad: bool) -> str:
        words = rng.choices(usual, k=300)
        for k in range(200, 300, 8) if bad else ():  # nothing toxic in the first two thirds
            words[k] = rng.choice(toxic)
        return joined.join(words)

    labels = [k % 2 for k in range(300)]
    return [text(bool(y)) for y in labels], labels, [text(True) for _ in range(20)], [text(False) for _ in range(20)]


@pytest.mark.parametrize(
    ("letters", "sizes", "joined"),
    [("".join(map(chr, range(0x4E00, 0x9FA5, 13))), (2, 3), ""), ("abcdefghijklmnoprstuvwz", (4, 8), "\u00a0"), ("abcdefghijklmnoprstuvwz", (4, 8), ",")],
    ids=["ideographs", "no-break spaces", "commas"],
)
def test_late_toxic_words_count(letters, sizes, joined):
    texts, labels, toxic, clean = _made_up(letters, sizes, joined)
    model = fit(texts, labels)
    table = WordTable(model.saved())
    right = sum(model.score(table, toxic) > 0.5) + sum(model.score(table, clean) < 0.5)
    assert right >= 38


def test_windows_cover_a_long_word():
    run = "".join(chr(97 + k * k % 26) for k in range(1000))
    windows = [w.decode() for w in windows_of(run.encode())]
    assert all(any(run[k : k + 20] in w for w in windows) for k in range(981))
    assert max(map(len, windows)) <= 48
