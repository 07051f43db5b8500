"""Word shingles of texts as 64-bit hashes, and their MinHash sketches."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from .grouping import bounded_slices

WORD = re.compile(r"\w+")
BANDS = 24
BAND_ROWS = 4
HASHES = BANDS * BAND_ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.RandomState(7).randint(0, 2**63 - 1, HASHES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Per text its distinct shingles, ascending.

    A shingle is a run of ``words`` words: lower-cased letters, digits and
    underscores. A shorter text has one shingle of all its words; a null text
    or one without words has none.
    """
    sizes = np.array([len(t or "") for t in texts], np.int64)
    return [s for part in bounded_slices(sizes, len(texts)) for s in _shingle_sets(texts[part], words)]


def _shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    split = [WORD.findall(t.lower()) if t else [] for t in texts]
    pad = [""] * words
    flat = np.array([w for s in split for w in (*s, *pad)], dtype=object)
    one = pd.util.hash_array(flat, categorize=False)
    size = len(one) - words + 1
    run = np.zeros(size, np.uint64)
    for k in range(words):
        run = run * _STEP + one[k : k + size]
    run ^= run >> np.uint64(29)
    run *= np.uint64(0xBF58476D1CE4E5B9)
    run ^= run >> np.uint64(32)
    sets, at = [], 0
    for s in split:
        sets.append(np.unique(run[at : at + max(len(s) - words + 1, min(len(s), 1))]))
        at += len(s) + words
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``HASHES`` 16-bit MinHash values per set; every set has members."""
    out = np.empty((len(sets), HASHES), np.uint16)
    done = 0
    while done < len(sets):
        end, total = done, 0
        while end < len(sets) and (end == done or total + len(sets[end]) <= 60_000):
            total += len(sets[end])
            end += 1
        flat = np.concatenate(sets[done:end])
        starts = np.cumsum([0, *(len(s) for s in sets[done : end - 1])])
        for k, m in enumerate(_MULTIPLIERS):
            low = np.minimum.reduceat(flat * m, starts)
            out[done:end, k] = (low * _STEP) >> np.uint64(48)
        done = end
    return out
