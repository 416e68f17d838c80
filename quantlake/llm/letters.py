"""Texts as numpy arrays of letter codes, for character n-gram models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bits of a letter code. Letters up to U+0BFF keep their code point; later ones share the rest.
BITS = 12
CHUNK_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """Letter code by code point: case folded, 0 for anything that isn't a letter."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            letter = ord(char.lower()[0])
            table[point] = letter if letter < 0xC00 else 0xC00 + letter % 0x400
    return table


def letter_chunks(texts: list[str | None], size: int = CHUNK_CHARS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, codes, offsets) for runs of texts of about ``size`` characters.

    Text ``first + i`` has ``codes[offsets[i]:offsets[i + 1]]``: its letters, with one 0 for
    each run of other characters and one at either end. A null text counts as empty.
    """
    first, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "") + 2
        if total >= size or i + 1 == len(texts):
            part = texts[first : i + 1]
            raw = " ".join(f" {t or ''}" for t in part) + " "
            codes = _codes()[np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), np.uint32)]
            starts = np.cumsum([0, *(len(t or "") + 2 for t in part)])
            keep = np.ones(len(codes), bool)
            keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
            keep[starts[:-1]] = True
            yield first, codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
            first, total = i + 1, 0


def ngram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """For each position the code of the ``order`` symbols that end there, as one integer."""
    keys = codes.copy()
    for back in range(1, order):
        keys[back:] |= codes[:-back] << (BITS * back)
    return keys
