"""Packs documents into training sequences of equal length by the sum-of-squares rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gatekeep.llm.batches import text_blocks
from gatekeep.llm.tokens import shared_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class Piece(NamedTuple):
    """A stretch of one document's ids."""

    document: int
    start: int
    length: int


class LevelPacker:
    """Places pieces into windows of ``size`` tokens, one after another.

    ``levels[h]`` counts the open windows that are filled up to ``h``.  A piece
    goes where the sum of the squared counts grows least, which keeps any one
    fill level from piling up windows that no later piece completes.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    @property
    def n_open(self) -> int:
        return int(self.levels.sum())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece shorter than a window into one; returns the window if that fills it."""
        n, levels = piece.length, self.levels
        used = np.flatnonzero(levels[: self.size - n + 1])
        best, window = 0, []
        if len(used):
            after = levels[used + n]  # a full window counts no more, so levels[size] stays 0
            growth = 2 * (after - levels[used]) + np.where(used + n < self.size, 2, 1)
            i = len(used) - 1 - int(growth[::-1].argmin())  # of equals, the fullest
            if growth[i] <= 2 * levels[n] + 1:
                best = int(used[i])
        if best:
            levels[best] -= 1
            window = self._open[best].pop()
        window.append(piece)
        if best + n == self.size:
            return window
        levels[best + n] += 1
        self._open[best + n].append(window)
        return None

    def settle(self) -> Iterator[list[Piece]]:
        """Close all open windows: pieces of the emptiest are cut to fill the fullest.

        All but one of the windows come out full.
        """
        windows = [(self.size - h, w) for h in sorted(self._open, reverse=True) for w in self._open[h]]
        self.levels[:] = 0
        self._open.clear()
        last = len(windows) - 1
        for i, (gap, window) in enumerate(windows):
            while gap and i < last:
                giver = windows[last][1]
                piece = giver.pop()
                taken = min(gap, piece.length)
                window.append(piece._replace(length=taken))
                gap -= taken
                if taken < piece.length:
                    giver.append(piece._replace(start=piece.start + taken, length=piece.length - taken))
                elif not giver:
                    last -= 1
            if i <= last:
                yield window


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, max_open: int = 1024
) -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most ``size`` tokens.

    A document's ids are those of the tokenizer file, then ``end_id``.  Full
    windows are cut off long documents; what remains is placed by
    :class:`LevelPacker`.  Every task packs its own rows without a shuffle and
    leaves at most one sequence partly filled, besides one whenever more than
    ``max_open`` windows are open, which bounds its memory.

    One row per piece: ``start`` is its place in the document, ``offset`` its
    place in the sequence, ``ids`` its tokens as little-endian unsigned 32-bit
    numbers.  A null or empty text is a document of the end id alone; rows that
    repeat a ``doc_id``, or have none, are documents of their own.  Other
    columns of ``docs`` play no part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer), LevelPacker(size)
        doc_ids: dict[int, int | None] = {}
        tokens: dict[int, np.ndarray] = {}
        sequence = TaskContext.get().partitionId() << 33
        n_docs, done = 0, []

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for piece in window:
                    ids = tokens[piece.document]
                    part = ids[piece.start : piece.start + piece.length].tobytes()
                    row = (doc_ids[piece.document], piece.start, piece.length, len(ids), sequence, offset, part)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += piece.length
                sequence += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch, texts in text_blocks(batches):
            ids, sizes = encoder.encode(texts)
            ends = np.cumsum(sizes)
            for doc_id, end, n in zip(batch.column("doc_id").to_pylist(), ends.tolist(), sizes.tolist()):
                doc_ids[n_docs] = doc_id
                tokens[n_docs] = np.append(ids[end - n : end], np.uint32(end_id)).astype("<u4")
                whole, rest = divmod(n + 1, size)
                done += [[Piece(n_docs, i * size, size)] for i in range(whole)]
                if rest and (full := packer.place(Piece(n_docs, whole * size, rest))):
                    done.append(full)
                n_docs += 1
            if packer.n_open > max_open:
                done += packer.settle()
                for i in range(0, len(done), 512):
                    yield rows(done[i : i + 512])
                done = []
                doc_ids.clear()
                tokens.clear()
        done += packer.settle()
        for i in range(0, len(done), 512):
            yield rows(done[i : i + 512])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
