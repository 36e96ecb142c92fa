"""What counts as a letter when languages are told apart."""

from __future__ import annotations

from larder.llm.language_id import fit


def test_emoji_are_no_letters():
    model = fit(["the cat sat on the mat", "le chat est sur la table"], ["en", "fr"])
    names, scores = model.predict(["\U0001f600\U0001f680", "\U0001f600 12", "the cat \U0001f600", "\U00020000\U00020001\U00020002"])
    assert names[:3] == ["und", "und", "en"]
    assert list(scores[:2]) == [0, 0]
    assert names[3] != "und"  # ideographs beyond the first plane are letters
