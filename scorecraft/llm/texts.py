"""Words and word shingles of whole texts, as bytes.

Words are runs of anything but the six ASCII white-space characters; A-Z are lower-cased and other
letters are left alone. Both rules work on UTF-8 bytes, so texts are never decoded.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def normal(text: str | None) -> bytes:
    """The text's words in lower case, joined by single spaces; null counts as empty."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(LOWER).split())


def word_bounds(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of each word of `normal` text."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(words)]))


def shingle_hashes(words: bytes, size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of `size` words of `normal` text; of the whole text if it has fewer."""
    starts, ends = word_bounds(words)
    n = max(len(starts) - size + 1, min(len(starts), 1))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(words[i:j], seed) for i, j in
                        zip(starts[:n].tolist(), ends[min(size, len(ends)) - 1:].tolist() if n else ())),
                       np.uint64, n)
