"""SHA-256 on many short messages at once, with access to the state between blocks.

A digest written as 64 hexadecimal characters fills one block of SHA-256 exactly. A node that hashes
the digests of its children therefore passes through one state of 32 bytes before each child, from
which the hash can be taken up again. ``hashlib`` offers no such states to store, so the compression
function is written here with numpy; its results equal ``hashlib``'s.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa

_U = np.uint32
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
_WIDTH = 4096  # messages hashed side by side, few enough to stay in the processor's cache


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**3 <= n else (low, middle - 1)
    return low


_PRIMES = [p for p in range(2, 312) if all(p % d for d in range(2, isqrt(p) + 1))]
# The standard's constants: fractions of the primes' cube roots and, for the first state, square roots.
_ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES], _U)
_FIRST = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], _U)


def first_states(n: int) -> np.ndarray:
    return np.repeat(_FIRST[:, None], n, axis=1)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x >> _U(by)) | (x << _U(32 - by))


def _compress(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    words = list(block)
    a, b, c, d, e, f, g, h = state
    for i, constant in enumerate(_ROUNDS):
        if i >= 16:
            x, y = words[i - 15], words[i - 2]
            x = _turn(x, 7) ^ _turn(x, 18) ^ (x >> _U(3))
            y = _turn(y, 17) ^ _turn(y, 19) ^ (y >> _U(10))
            words.append(words[i - 16] + x + words[i - 7] + y)
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + constant + words[i]
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def absorb(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (8, n) after one more block of 64 bytes each, ``blocks`` (n, 64)."""
    words = np.ascontiguousarray(np.ascontiguousarray(blocks).view(">u4").astype(_U).T)
    parts = [_compress(state[:, at : at + _WIDTH], words[:, at : at + _WIDTH]) for at in range(0, words.shape[1], _WIDTH)]
    return np.concatenate([*parts, state[:, :0]], axis=1)


def finish(state: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Hexadecimal digests (n, 64) of messages that end after ``n_blocks`` whole blocks."""
    last = np.zeros((len(n_blocks), 16), ">u4")
    last[:, 0] = 0x80000000
    last[:, 15] = n_blocks * 512
    raw = np.ascontiguousarray(absorb(state, last.view(np.uint8)).T).astype(">u4").view(np.uint8)
    return np.stack([_HEX[raw >> 4], _HEX[raw & 15]], axis=2).reshape(len(n_blocks), 64)


def state_bytes(state: np.ndarray) -> np.ndarray:
    """States (8, n) as rows of 32 bytes."""
    return np.ascontiguousarray(state.T).astype(">u4").view(np.uint8)


def states_from(raw: np.ndarray) -> np.ndarray:
    """Rows of 32 bytes as states (8, n)."""
    return np.ascontiguousarray(np.ascontiguousarray(raw).view(">u4").astype(_U).T)


def blocks_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 64-byte blocks of a column of hexadecimal digests joined to strings, and where each row's start."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if len(column) and data is not None else np.zeros(0, np.uint8)
    return raw.reshape(-1, 64), (ends - ends[0]) // 64
