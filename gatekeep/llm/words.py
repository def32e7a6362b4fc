"""Words of many texts at once, as numpy arrays over their bytes."""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ x >> np.uint64(32)


class Rolling:
    """Hashes of many stretches of a row of values, from one running sum.

    A stretch hashes to the sum of its values, each plus one, times powers of an
    odd number, counted from its start; 64-bit arithmetic wraps, so the power at
    the start is divided out exactly.
    """

    def __init__(self, odd: int):
        self._factors = [np.uint64(odd), np.uint64(pow(odd, -1, 1 << 64))]
        self._powers = [np.ones(1, np.uint64)] * 2

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers[0]) <= len(values):
            for k, factor in enumerate(self._factors):
                row = np.full(len(values) + 1, factor)
                row[0] = 1
                self._powers[k] = np.multiply.accumulate(row)
        up, down = self._powers
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of some UTF-8 texts: the stretches between ASCII white space.

    ``starts`` and ``ends`` are places in ``bytes``, which holds the texts with
    a line break after each; ``first[i]`` is the number of text i's first word
    and ``text_of`` has each word's text.
    """

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        solid = ~SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(solid.view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_starts = np.concatenate(([0], np.cumsum(sizes)))
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def windows(self, length: int) -> np.ndarray:
        """The first words of all windows of ``length`` words of one text."""
        return np.flatnonzero(np.arange(len(self.starts)) + length <= self.first[1:][self.text_of])
