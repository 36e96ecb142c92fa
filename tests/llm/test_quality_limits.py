"""Quality limits when a source holds much junk."""

from __future__ import annotations

import random

from larder.llm.quality_rules import judge_quality


def _text(rng: random.Random, junk: bool) -> str:
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(80)]
    return " ".join(w + "#$%&" * (rng.random() < 0.8) if junk else w for w in words)


def test_junk_does_not_set_its_own_limit(spark):
    rng = random.Random(5)
    # made-up texts; a share of each source is deliberately full of symbols
    junk_share = {("en", "a"): 0, ("en", "b"): 0, ("en", "mixed"): 0.4, ("en", "junk"): 1, ("fr", "only"): 0.4, ("de", "a"): 0, ("de", "b"): 0}
    rows = []
    for (lang, source), share in junk_share.items():
        for k in range(150):
            junk = k < 150 * share
            rows.append((2 * len(rows) + junk, _text(rng, junk), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for r in judge_quality(docs).collect():
        assert r.kept == (r.doc_id % 2 == 0)
