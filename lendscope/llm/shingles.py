"""Word n-gram sets and MinHash band keys of texts, computed for many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], dtype=np.uint64)
#: Characters of text whose words are held in memory at once.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with about ``limit`` characters, one text at least."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def ngram_sets(texts: Sequence[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams as sorted 32-bit hashes, and where each text's begin.

    A text with fewer words than ``size`` has one n-gram of all its words; one without words
    has none. Two texts of 1,000 n-grams share a hash by chance once in some 4,000 pairs.
    """
    per_text = [_WORD.findall((t or "").lower()) for t in texts]
    counts = np.array([len(w) for w in per_text], dtype=np.int64)
    flat = np.array([w for ws in per_text for w in ws] or [""], dtype=object)
    hashed = pd.util.hash_array(flat)
    ends = np.cumsum(counts)
    starts_n = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    owner = np.repeat(np.arange(len(texts)), starts_n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(starts_n) - starts_n, starts_n)
    at += (ends - counts)[owner]
    mixed = np.zeros(len(owner), dtype=np.uint64)
    for k in range(size):
        inside = at + k < ends[owner]
        word = np.where(inside, hashed[np.minimum(at + k, len(hashed) - 1)], 0)
        mixed = (mixed ^ word.astype(np.uint64)) * _MIX[k % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    keyed = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (mixed >> np.uint64(32)))
    offsets = np.searchsorted(keyed >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    return (keyed & np.uint64(0xFFFFFFFF)).astype(np.uint32), offsets


def band_keys(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one row of ``bands`` 64-bit values for each non-empty text."""
    first = offsets[:-1][np.diff(offsets) > 0]
    draw = np.random.default_rng(20240229)
    keys = np.empty((len(first), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(first), band + 1, dtype=np.uint64)
        for _ in range(rows):
            odd, shift = draw.integers(0, 1 << 32, 2, dtype=np.uint32)
            spread = grams * (odd | np.uint32(1)) + shift
            spread ^= spread >> np.uint32(16)
            spread *= np.uint32(0x7FEB352D)
            least = np.minimum.reduceat(spread, first) if len(first) else spread[:0]
            key = (key ^ least) * _MIX[0]
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys


def plan_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows: the longest bands that still find a pair at ``threshold`` with ``recall``.

    Two texts of similarity s agree in a band of r rows with probability s^r, so b bands miss
    them with (1 - s^r)^b. Longer bands bring fewer false candidates and need more hashes.
    """
    best = None
    for rows in range(1, 33):
        hit = threshold ** rows
        bands = 1 if hit >= 1 else int(np.ceil(np.log(1 - recall) / np.log(1 - hit)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("no banding within max_hashes reaches this recall")
    return best
