"""A direct, exact nearest-neighbour imputer used to check the Spark one.

Compares every receiver with every donor using exact rational distances
over the decimal values as written, so it is only meant for the small tables the tests build or read.
"""

from __future__ import annotations

from fractions import Fraction

import math


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _exact(v: float) -> Fraction:
    """The value as written (shortest decimal form), so 0.7 - 0.6 ties with 0.6 - 0.5."""
    return Fraction(repr(v))


def brute_knn(rows: list[dict], features: list[str], key: str, k: int = 10, block: str | None = None) -> dict:
    """``{(key value, feature): fill}`` for every missing cell of ``features``."""
    m = len(features)
    blk = (lambda r: (r[block] is None, r[block])) if block else (lambda r: None)
    fills = {}
    for f in features:
        for r in rows:
            if not _missing(r[f]):
                continue
            same = [d for d in rows if blk(d) == blk(r)]
            present = [d for d in same if not _missing(d[f])]
            scored = []
            for d in present:
                shared = [g for g in features if g != f and not _missing(r[g]) and not _missing(d[g])]
                if not shared:
                    continue
                sq = sum((_exact(r[g]) - _exact(d[g])) ** 2 for g in shared)
                scored.append((sq * m / len(shared), d[key], d[f]))
            scored.sort(key=lambda t: (t[0], t[1]))
            chosen = scored[:k]
            if chosen:
                fills[(r[key], f)] = sum(v for _, _, v in chosen) / len(chosen)
            elif present:
                fills[(r[key], f)] = sum(d[f] for d in present) / len(present)
            else:
                fills[(r[key], f)] = None
    return fills
