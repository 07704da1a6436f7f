"""Word shingles of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of bytes other than space and the ASCII controls tab to carriage
return; A-Z count as a-z. All functions are pure numpy and run inside tasks.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_MUL = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    return x * _MUL


def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MUL)
    values[65:91] = values[97:123]
    gap = np.zeros(256, dtype=bool)
    gap[[32, *range(9, 14)]] = True
    return values, gap


_VALUES, _GAP = _tables()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below n."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _POWERS["up"], _POWERS["down"] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the number of words per text."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    up, down = _powers(len(data))
    gap = _GAP[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * down[starts])
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, borders))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is five words in a row. A text of one to four words has one
    shingle, its whole sequence; a null text or one without words has none.
    """
    out: list[np.ndarray] = []
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(data) > 1 << 20:
            out += _sets(chunk)
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    return out + (_sets(chunk) if chunk else [])


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    hashes, counts = word_hashes(texts)
    n = max(0, len(hashes) - WIDTH + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(WIDTH):
        rolled = rolled * _STEP + hashes[k : k + n]
    rolled = mix(rolled)
    out, at = [], 0
    for count in counts.tolist():
        if count >= WIDTH:
            found = np.sort(rolled[at : at + count - WIDTH + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif count:
            whole = np.array([count], dtype=np.uint64)
            for h in hashes[at : at + count]:
                whole = whole * _STEP + h
            out.append(mix(whole + np.uint64(1)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
        at += count
    return out
