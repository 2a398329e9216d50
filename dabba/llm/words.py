"""Hashes of all words of a column of texts, computed on its raw UTF-8 bytes with numpy.

Words are runs of bytes of one class, so a text is never turned into Python strings. The hash
of a word depends only on its bytes: it is the same in every task and run.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WINDOW = 2**21
_LONG = 256  # sums modulo 2^64 tell all shorter words apart about as well as random numbers would

# Byte classes: 0 ends a word; a change between other classes also does.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
# Letters and digits apart from punctuation; bytes of non-ASCII characters count as letters.
PUNCTUATED = np.full(256, 2, np.uint8)
PUNCTUATED[[i for i in range(256) if i >= 128 or chr(i).isalnum()]] = 1
PUNCTUATED[[0x20, *range(0x09, 0x0E)]] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text starts and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def span_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the bytes from each start up to its stop; spans are in order and do not overlap."""
    hashes = np.empty(len(starts), _U)
    at = 0
    while at < len(starts):  # windows of whole words bound the memory that sums take
        upto = max(at + 1, int(np.searchsorted(stops, starts[at] + _WINDOW, "right")))
        origin, past = starts[at], stops[upto - 1]
        part = raw[origin:past]
        if lower:
            part = part + (((part >= 65) & (part <= 90)) * np.uint8(32)).astype(np.uint8)
        sums = np.zeros(len(part) + 1, _U)
        np.cumsum((part.astype(_U) + _U(1)) * _powers(_BASE, len(part)), out=sums[1:])
        s, e = starts[at:upto] - origin, stops[at:upto] - origin
        hashes[at:upto] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(part))[s]
        at = upto
    hashes = mix(hashes + (stops - starts).astype(_U))
    for i in np.flatnonzero(stops - starts > _LONG):
        word = raw[starts[i] : stops[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest())
    return hashes


def word_hashes(
    texts: pa.Array, classes: np.ndarray = SPACED, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and for each text where its words start.

    The second array has one entry more than there are texts. A null text has no words.
    ``lower`` turns A-Z into a-z first.
    """
    raw, ends = text_bytes(texts)
    if len(raw) == 0:
        return np.zeros(0, _U), np.zeros(len(ends), np.int64)
    kind = classes[raw]
    new = np.empty(len(raw) + 1, bool)
    new[0] = new[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[ends] = True
    cuts = np.flatnonzero(new)
    inside = kind[cuts[:-1]] != 0
    starts, stops = cuts[:-1][inside], cuts[1:][inside]
    return span_hashes(raw, starts, stops, lower), np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; ``len(words) - size + 1`` of them."""
    total = np.zeros(max(0, len(words) - size + 1), _U)
    for i in range(size):
        total = mix(total * _U(3) + words[i : i + len(total)])
    return total


def in_parts(function, texts: pa.Array, rows: int = 512) -> pa.Array:
    """``function`` applied to ``rows`` texts at a time, which bounds the memory it needs."""
    parts = [function(texts[at : at + rows]) for at in range(0, max(1, len(texts)), rows)]
    return pa.concat_arrays(parts)
