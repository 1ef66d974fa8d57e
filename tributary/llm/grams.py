"""Hashed character q-grams of texts."""

from __future__ import annotations

import numpy as np


def folded_codes(text: str | None) -> np.ndarray:
    """Code points with A to Z lowered and ASCII white space as a space, one for each character of the text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    folded = codes + ((codes - np.uint32(65)) < 26).astype(np.uint32) * np.uint32(32)
    folded[(codes - np.uint32(9)) < 5] = 32
    return folded


def gram_hashes(codes: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each length, one 32-bit hash for each position at which a q-gram of that length starts."""
    powers, width = {1: codes * np.uint32(0x9E3779B1)}, 1
    while 2 * width <= min(max(lengths), len(codes)):
        half = powers[width]
        powers[2 * width] = _joined(half, half, width)
        width *= 2
    found = {}
    for length in lengths:
        if length > len(codes):
            found[length] = np.empty(0, dtype=np.uint32)
            continue
        total, done = None, 0
        for width in sorted(powers, reverse=True):
            if done + width <= length:
                total = powers[width] if total is None else _joined(total, powers[width], done)
                done += width
        found[length] = total
    return found


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of what starts at each position of ``left`` and goes on ``shift`` characters later in ``right``."""
    right = right[shift:]
    both = left[:len(right)] * np.uint32(0x85EBCA6B + 2 * shift) + right
    return both ^ (both >> np.uint32(15))
