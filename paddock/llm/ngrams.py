"""Hashed character n-grams of whole texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHARS_AT_ONCE = 1 << 18
_PRIME = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


def gram_buckets(text: str, longest: int, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers (0 .. 2**bits - 1) of all character n-grams of 1 to
    ``longest`` characters, in pieces, so that memory stays bounded for texts
    of any length. Every n-gram of the text is produced exactly once."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - bits)
    for start in range(0, len(codes), CHARS_AT_ONCE):
        piece = codes[start:start + CHARS_AT_ONCE + longest - 1]
        starts = min(CHARS_AT_ONCE, len(codes) - start)
        grams = np.zeros(len(piece), np.uint32)
        for size in range(1, longest + 1):
            if len(piece) < size:
                break
            grams = grams[:len(piece) - size + 1] * _PRIME + piece[size - 1:] + np.uint32(size)
            yield ((grams[:starts] * _MIX) >> shift).astype(np.intp)
