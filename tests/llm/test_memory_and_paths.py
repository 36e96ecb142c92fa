"""Memory of language profiles in scripts with many letters, and folders on S3."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from larder.llm import language_id
from larder.llm.language_id import LanguageModel
from larder.llm.token_files import open_folder


def made_up(texts: int, chars: int) -> list[str]:
    draw = np.random.default_rng(1)
    return ["".join(map(chr, 0x4E00 + draw.integers(0, 5000, chars))) for _ in range(texts)]


def test_thousands_of_letters_take_bounded_memory():
    model = LanguageModel([], np.zeros((0, language_id.DIMENSIONS), np.float32))
    texts = made_up(256, 2000)
    tracemalloc.start()
    model.profiles(texts)
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()


def test_profiles_do_not_depend_on_the_blocks(monkeypatch):
    texts = [*made_up(5, 300), "some English words", "", "und deutsche"]
    want, known = LanguageModel([], np.zeros((0, language_id.DIMENSIONS), np.float32)).profiles(texts)
    monkeypatch.setattr(language_id, "KINDS_AT_ONCE", 7)
    got, same = LanguageModel([], np.zeros((0, language_id.DIMENSIONS), np.float32)).profiles(texts)
    assert (got == want).all() and (known == same).all()


@pytest.mark.parametrize("name", ["s3", "s3a", "s3n"])
def test_folders_on_s3(name):
    system, path = open_folder(f"{name}://bucket/folder?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")
