"""Hashed words and word shingles of texts, computed for a batch of rows at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

_ODD = np.random.default_rng(20250601).integers(0, 2**63, size=4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and remainders look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8; ``fold_case`` lowers A to Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if fold_case else data).split()


def hashed_words(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.empty(0, dtype=np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def hashed_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; empty with fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _ODD[k]
    return mixed(total)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` lower-cased words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes = hashed_words(split_words(text, fold_case=True))
    return np.unique(hashed_windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes
