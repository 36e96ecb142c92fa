"""Benchmark items in made-up documents: copied, re-capitalised, and asked again with other values."""

from __future__ import annotations

import pytest

from larder.llm.decontamination import find_leaks

SERIES = "What is the next number in 2, 4, 8, 16, 32, 64?"
TRAIN = "A train leaves Paris at 9 and travels 120 km in 2 hours. Anna boards it in Lyon 2 hours later. How far has it gone?"
LEAKS = {
    "a copy with few plain words": SERIES,
    "one of two equal numbers changed": TRAIN.replace("in 2 hours", "in 3 hours"),
    "a lower-case copy": TRAIN.lower(),
    "a copy in capitals": TRAIN.upper(),
    "other numbers, names and units": "A train leaves Berlin at 7 and travels 95 miles in 4 hours. Peter boards it in Mainz 4 hours later. How far has it gone?",
    "a copy behind a bullet": "Homework:\n- " + TRAIN,
}
CLEAN = {
    "the same words in another order": " ".join(reversed(TRAIN.split())),
    "only the beginning": "A train leaves Paris at 9 and nobody knows where it will go, said Anna, who had missed it again.",
    "other numbers in a row": "The lottery drew 2, 4, 8, 17, 31, 65 on Monday and nobody had guessed what the next number was.",
    "nothing": None,
}


@pytest.fixture(scope="module")
def leaks(spark):
    before, after = "It had rained all day and the reading group met in the kitchen. ", " Nobody answered, so they went home early and slept."
    texts = {k: before + t + after if t else t for k, t in (LEAKS | CLEAN).items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    items = spark.createDataFrame([(1, SERIES), (2, TRAIN), (3, None)], "item_id long, text string")
    return {r.doc_id for r in find_leaks(docs, items).collect()}


@pytest.mark.parametrize("name", LEAKS)
def test_found(leaks, name):
    assert name in leaks


@pytest.mark.parametrize("name", CLEAN)
def test_left_alone(leaks, name):
    assert name not in leaks
