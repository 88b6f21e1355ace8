"""Word boundaries and Rabin-Karp word hashes of many texts at once, in numpy.

Texts are joined into one byte buffer, so a slice of short documents and one very
long document take the same path.  Hashes are polynomials over the bytes modulo
2**64, read from prefix sums and then mixed; equal words have equal hashes
everywhere, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hammerprice.llm.worker_state import kept

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLICE_BYTES = 8 << 20
_PIECE_BYTES = 1 << 20

#: Bytes that belong to a word when words are what stands between white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents below ``n``."""
    out = []
    for b in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, b, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, from one prefix sum."""
    tables = kept("powers", dict)
    if len(tables.get("up", ())) <= len(values):  # one pair, as long as the longest piece so far
        tables["up"], tables["down"] = _powers(1 << max(10, int(len(values)).bit_length()))
    up, down = tables["up"], tables["down"]
    prefix = np.zeros(len(values) + 1, np.uint64)
    # One more than each byte, so that zero bytes count too.
    np.cumsum((values + np.uint64(1)) * up[: len(values)], dtype=np.uint64, out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


class Words:
    """The words of several texts: byte spans in ``data``, hashes, and each text's range of words."""

    def __init__(self, texts: list[bytes | None], kind: np.ndarray, prefix: int = 0):
        """``prefix`` > 0 also hashes each word's first ``prefix`` bytes (``self.stems``)."""
        parts = [t or b"" for t in texts]
        self.data = b"\n".join(parts)
        raw = np.frombuffer(self.data, np.uint8)
        starts, ends, hashes, stems = [], [], [], []
        at = 0
        while at < len(raw):
            stop = min(len(raw), at + _PIECE_BYTES)
            while stop < len(raw) and kind[raw[stop]]:  # end between words, however long a word is
                ahead = np.flatnonzero(~kind[raw[stop : stop + _PIECE_BYTES]])
                stop = stop + int(ahead[0]) if len(ahead) else min(len(raw), stop + _PIECE_BYTES)
            piece = raw[at:stop]
            edges = np.flatnonzero(np.diff(kind[piece], prepend=False, append=False))
            s, e = edges[::2], edges[1::2]
            hashes.append(mix(_span_hashes(piece, s, e)))
            if prefix:
                stems.append(mix(_span_hashes(piece, s, np.minimum(e, s + prefix))))
            starts.append(s + at)
            ends.append(e + at)
            at = stop
        empty = [np.zeros(0, np.int64)]
        self.starts = np.concatenate(starts or empty)
        self.ends = np.concatenate(ends or empty)
        self.hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        self.stems = np.concatenate(stems or [np.zeros(0, np.uint64)])
        text_starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        #: Words of text i: ``first[i]`` up to ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.first)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.arange(n)
        text_end = np.repeat(self.first[1:], self.counts)
        at = at[at + size <= text_end[:n]]
        return mix(_rolling(self.hashes, at, size)), at


def _rolling(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of ``size`` values from every position in ``at`` (Horner's rule, vectorised)."""
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + values[at + k]
    return out


def slices(texts: list, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Consecutive index ranges whose texts hold about ``max_bytes`` together (one text at least)."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t or b"")
        if total >= max_bytes:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
