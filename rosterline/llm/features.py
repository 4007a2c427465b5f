"""Hashed text features as numpy arrays."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
CHARS_AT_ONCE = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def letters_only(points: np.ndarray) -> np.ndarray:
    """Lower-cased code points with each run of signs, digits and white space as one space."""
    latin = (points >= ord("a")) & (points <= ord("z"))
    general_punctuation = (points >= 0x2000) & (points < 0x2070)
    letter = latin | ((points >= 0xC0) & ~general_punctuation)
    points = np.where(letter, points, ord(" ")).astype(np.uint64)
    return points[letter | np.r_[True, letter[:-1]]] if len(points) else points


def char_gram_counts(text: str, sizes: tuple[int, ...], buckets: int, prepare=lambda points: points) -> np.ndarray:
    """How many of the text's character n-grams fall into each of ``buckets`` (a power of two).

    Very long texts are taken in pieces; the few n-grams across their borders are left out.
    """
    counts = np.zeros(buckets, np.int64)
    down = np.uint64(64 - buckets.bit_length() + 1)
    for at in range(0, max(len(text), 1), CHARS_AT_ONCE):
        points = prepare(code_points(text[at : at + CHARS_AT_ONCE]))
        for size in sizes:
            n = len(points) - size + 1
            if n <= 0:
                continue
            grams = np.full(n, size, np.uint64)
            for i in range(size):
                grams = (grams ^ points[i : i + n]) * MIX
                grams ^= grams >> np.uint64(31)
            counts += np.bincount(((grams * MIX) >> down).astype(np.int64), minlength=buckets)
    return counts
