"""Columns of Arrow record batches as the operators' tasks use them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

#: UTF-8 bytes of text that a task works on at once.
BLOCK_BYTES = 1_000_000
_GAP = re.compile(rb"(?<=[^ \t-\r])[ \t-\r]")


def blocks_of(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes; a longer text has one of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or i == len(texts):
            yield texts[first:i]
            first, held = i, 0


def stretches(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, each cut off where white space follows a word."""
    first = 0
    while len(text) - first > size and (gap := _GAP.search(text, first + size)):
        yield text[first : gap.start()]
        first = gap.start()
    yield text[first:] if first else text


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of record batches with their texts as UTF-8 bytes (null: empty), of about :data:`BLOCK_BYTES`."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        first = before = 0
        while first < len(texts):
            upto = min(int(np.searchsorted(ends, before + BLOCK_BYTES)) + 1, len(texts))
            yield batch.slice(first, upto - first), texts.slice(first, upto - first).fill_null(b"").to_pylist()
            first, before = upto, int(ends[upto - 1])


def squeeze(values: np.ndarray, ascending: bool = False) -> bytes:
    """64-bit values as byte planes without the empty ones, so that they compress well."""
    values = values.astype(np.uint64)
    if ascending:
        values = np.diff(values, prepend=np.uint64(0))
    planes = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([planes]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :planes].T.tobytes()


def unsqueeze(data: bytes, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    values = values.view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Whole numbers in few bytes."""
    return ZstdCompressor(level=1).compress(squeeze(values, ascending))


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    return unsqueeze(ZstdDecompressor().decompress(data), ascending)
