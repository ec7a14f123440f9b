"""Hashes of word shingles for batches of texts, without a Python step per word."""

from __future__ import annotations

import functools

import numpy as np

#: Small letters stand for capitals, and a space for ASCII punctuation and white space.
PLAIN_BYTES = bytes(ord(c.lower()) if (c := chr(b)).isalnum() or b > 127 else 32 for b in range(256))
BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@functools.cache
def byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 to base**(count-1) modulo 2**64, by doubling."""
    out, done = np.ones(max(1, count), np.uint64), 1
    while done < count:
        step = min(done, count - done)
        out[done : done + step] = out[:step] * (out[done - 1] * base)
        done += step
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(31))) * BASE
    return h ^ (h >> np.uint64(29))


def shingle_hashes(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts in order, as 64-bit hashes, and where each text's begin (one entry more than texts).

    Words are runs of letters, digits and characters beyond ASCII, in small letters.
    A text of fewer words than a shingle has is one shingle; a text without words has none.
    """
    plain = [(t or "").lower().encode("utf-8", "replace").translate(PLAIN_BYTES) for t in texts]
    data = np.frombuffer(b" " + b" ".join(plain) + b" ", np.uint8)
    is_word = data != 32
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    power = powers(BASE, len(data))
    inverse = powers(np.uint64(pow(int(BASE), -1, 1 << 64)), len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * power)])
    word = mix((sums[end] - sums[begin]) * inverse[begin])
    first_byte = np.cumsum([1, *(len(p) + 1 for p in plain)])
    first_word = np.searchsorted(begin, first_byte)
    count = np.diff(first_word)
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    partial, hashes = np.zeros(len(word), np.uint64), np.zeros(len(word), np.uint64)
    own = np.repeat(np.minimum(count, words), count)
    for k, factor in enumerate(powers(WORD_BASE, words)):
        partial = partial + padded[k : k + len(word)] * factor
        hashes[own == k + 1] = partial[own == k + 1]
    left = np.repeat(first_word[1:], count) - np.arange(len(word))  # words from here to the text's end
    keep = left >= own
    per_text = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    return mix(hashes[keep]), np.concatenate([[0], np.cumsum(per_text)])
