"""Helpers for tasks that work through their rows in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_ROWS = 1000
#: Characters of text that a task works on at once; a longer text is worked on alone.
SLICE_CHARS = 2_000_000


def bounded_slices(sizes: np.ndarray, rows: int) -> Iterator[slice]:
    """Consecutive slices of at most ``rows`` texts and ``SLICE_CHARS`` characters, given every text's size."""
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        fits = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_CHARS, side="right"))
        stop = min(max(fits, at + 1), at + rows)
        yield slice(at, stop)
        at = stop


def text_sizes(texts: pd.Series) -> np.ndarray:
    """The number of characters of each text; null has none."""
    return np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The number of bytes of each text of an Arrow column; null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of about ``SLICE_ROWS`` rows that never split a run of equal ``key`` values.

    Where the rows hold a ``text``, a frame has fewer of them when they are long.
    """
    held = None
    for frame in frames:
        sizes = text_sizes(frame["text"]) if "text" in frame else np.zeros(len(frame), np.int64)
        for rows in bounded_slices(sizes, SLICE_ROWS):
            part = frame.iloc[rows]
            part = part if held is None else pd.concat([held, part])
            keys = part[key].to_numpy()
            cut = len(keys) - int((keys == keys[-1])[::-1].argmin() or len(keys))
            if cut:
                yield part.iloc[:cut].reset_index(drop=True)
            held = part.iloc[cut:]
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def pairs_within(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of rows with equal keys, by distance; ``keys`` is sorted."""
    left = np.arange(len(keys))
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return
        yield left, left + step


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row it reaches over the given pairs."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root
