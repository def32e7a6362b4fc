"""Removes passages that earlier documents have already.

A passage is seen as its windows of consecutive words.  Windows are far more
than documents, so they never become rows: documents are dealt into chunks of
some megabytes, a chunk sends sorted arrays of window hashes to the tasks that
own a range of hashes, and these answer the chunk.  That happens twice:

1. *Sketch.*  Every chunk counts its windows in a count-min sketch, kept as a
   sorted list of the cells in use.  Merged, the sketches overestimate each
   window's count, never the reverse, and the chunks learn which of their
   cells hold two windows or more.
2. *Exact grouping.*  Only windows in such cells are grouped by their full
   hash of 96 bits, to find the smallest document id that has each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatekeep.llm.batches import squeeze, text_blocks, unsqueeze
from gatekeep.llm.words import Rolling, Words

CHUNK_BYTES = 16_000_000
#: Cells of the sketch per byte of text: about 30 to 60 for each window.
CELLS_PER_BYTE = 8
NO_ID = np.iinfo(np.int64).max
_BYTES, _WORDS, _CHECK = Rolling(0x9E3779B97F4A7C15), Rolling(0xD6E8FEB86659FD93), Rolling(0xA0761D6478BD642F)


def _among(values: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted array, and where."""
    if not len(ascending):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values, at


def _window_blocks(table: pa.Table, length: int) -> Iterator[tuple]:
    """Blocks of rows with their words, their windows' first words and 64-bit hashes."""
    for rows, texts in text_blocks(table.to_batches()):
        words = Words(texts)
        at = words.windows(length)
        each = _BYTES.hashes(words.bytes, words.starts, words.ends)
        yield rows, words, at, each, _WORDS.hashes(each, at, at + length)


def _by_range(keys: np.ndarray, n: int) -> list[slice]:
    """Where in sorted 64-bit keys each of n equal ranges lies."""
    bounds = [np.uint64((i << 64) // n) for i in range(1, n)]
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` without the words that a smaller ``doc_id`` has in the same window of ``length`` words.

    All columns stay; ``text`` loses the covered words and the white space after
    each, and ``n_words`` and ``n_removed`` say how many words there were and
    went (columns of these names are replaced).  Windows are those of the texts
    as given, not of what is left.  A null text has no words and stays null.
    Rows of one ``doc_id`` do not take words from each other; rows without one
    count as later than all others.
    """
    size = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_chunks = size // CHUNK_BYTES + 1
    n_ranges = size // (2 * CHUNK_BYTES) + 1
    drop_bits = np.uint64(64 - max(20, math.ceil(math.log2((size + 1) * CELLS_PER_BYTE))))
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    chunk_column = f"chunk_of_{max(names, key=len)}"  # longer than any column of docs, so never one of them
    chunked = docs.selectExpr("*", f"cast(pmod(xxhash64(doc_id, octet_length(text)), {n_chunks}) as int) `{chunk_column}`")

    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.concatenate([b[-1] for b in _window_blocks(table, length)]) >> drop_bits
        cells.sort()
        cells = cells[np.concatenate((np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]))]  # two of each do
        ranges = enumerate(_by_range(cells << drop_bits, n_ranges))
        return _rows("_range int, _chunk int, cells binary", [
            (i, key[0].as_py(), squeeze(cells[part], True)) for i, part in ranges if part.stop > part.start
        ])

    def repeated(table: pa.Table) -> pa.Table:
        chunks, own = table["_chunk"].to_pylist(), [unsqueeze(x, True) for x in table["cells"].to_pylist()]
        cells = np.sort(np.concatenate(own))
        cells = np.unique(cells[1:][cells[1:] == cells[:-1]])
        found = [(chunk, np.unique(x[_among(x, cells)[0]])) for chunk, x in zip(chunks, own)]
        return _rows("_chunk int, cells binary", [(chunk, squeeze(x, True)) for chunk, x in found if len(x)])

    def suspects(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([np.zeros(0, np.uint64), *(unsqueeze(x, True) for x in replies["cells"].to_pylist())]))
        found = []
        for rows, words, at, each, hashes in _window_blocks(table, length) if len(cells) else ():
            some = _among(hashes >> drop_bits, cells)[0]
            ids = rows.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            found.append((hashes[some], _check(each, at[some], length), ids[words.text_of[at[some]]]))
        hashes, check, ids = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.uint64),) * 3
        order = np.lexsort((ids, check, hashes))
        hashes, check, ids = hashes[order], check[order], ids[order]
        new = np.flatnonzero(_starts(hashes, check))
        last = np.append(new, len(hashes))[1:] - 1
        columns = hashes[new], check[new], ids[new], ids[last] > ids[new]
        return _rows("_range int, _chunk int, hashes binary, checks binary, ids binary, several binary", [
            (i, key[0].as_py(), squeeze(columns[0][part], True), *(squeeze(c[part]) for c in columns[1:]))
            for i, part in enumerate(_by_range(columns[0], n_ranges)) if part.stop > part.start
        ])

    def earliest(table: pa.Table) -> pa.Table:
        hashes = [unsqueeze(x, True) for x in table["hashes"].to_pylist()]
        chunk = np.repeat(table["_chunk"].to_numpy(), [len(x) for x in hashes])
        check, ids, several = (np.concatenate([unsqueeze(x) for x in table[c].to_pylist()]) for c in ("checks", "ids", "several"))
        hashes, ids = np.concatenate(hashes), ids.view(np.int64)  # ids may be negative
        order = np.lexsort((ids, check, hashes))
        hashes, check, ids, chunk, several = (x[order] for x in (hashes, check, ids, chunk, several))
        starts = _starts(hashes, check)
        lowest = ids[np.flatnonzero(starts)[np.cumsum(starts) - 1]]
        told = np.flatnonzero((lowest < ids) | (several > 0))
        told = told[np.argsort(chunk[told], kind="stable")]
        cuts = np.flatnonzero(np.diff(chunk[told], prepend=-1, append=-1))
        return _rows("_chunk int, hashes binary, checks binary, ids binary", [
            (int(chunk[part[0]]), squeeze(hashes[part], True), squeeze(check[part]), squeeze(lowest[part]))
            for part in (told[a:b] for a, b in zip(cuts, cuts[1:]))
        ])

    def without(table: pa.Table, replies: pa.Table) -> pa.Table:
        columns = [(c, c == "hashes") for c in ("hashes", "checks", "ids")]
        known = [np.concatenate([np.zeros(0, np.uint64), *(unsqueeze(x, up) for x in replies[c].to_pylist())]) for c, up in columns]
        order = np.lexsort((known[1], known[0]))
        known_hashes, known_checks, lowest = (x[order] for x in known)
        out = []
        for rows, words, at, each, hashes in _window_blocks(table, length):
            some, place = _among(hashes, known_hashes)
            at, place = at[some], place[some]
            check = _check(each, at, length)
            while (other := known_checks[place] < check).any():  # equal hashes of different windows lie side by side
                step = other & (known_hashes[np.minimum(place + 1, len(lowest) - 1)] == known_hashes[place]) & (place + 1 < len(lowest))
                if not step.any():
                    break
                place = place + step
            ids = rows.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            gone = at[(known_checks[place] == check) & (lowest[place].astype(np.int64) < ids[words.text_of[at]])]
            cover = np.bincount(gone, minlength=len(words.starts) + length) - np.bincount(gone + length, minlength=len(words.starts) + length)
            removed = np.cumsum(cover)[: len(words.starts)] > 0
            n_removed = np.bincount(words.text_of[removed], minlength=len(rows))
            texts = _without_words(words, removed)
            null = rows.column("text").is_null().to_numpy(zero_copy_only=False)
            new = pa.array([None if x else t for x, t in zip(null, texts)], pa.binary()).cast(pa.string())
            kept = {c: new if c == "text" else rows.column(c) for c in names}
            out.append(pa.table(kept | {"n_words": pa.array(words.counts), "n_removed": pa.array(n_removed)}))
        return pa.concat_tables(out)

    by_chunk = chunked.groupBy(f"`{chunk_column}`")
    sketches = by_chunk.applyInArrow(sketch, "_range int, _chunk int, cells binary")
    shared = sketches.groupBy("_range").applyInArrow(repeated, "_chunk int, cells binary")
    windows = by_chunk.cogroup(shared.groupBy("_chunk")).applyInArrow(
        suspects, "_range int, _chunk int, hashes binary, checks binary, ids binary, several binary"
    )
    owners = windows.groupBy("_range").applyInArrow(earliest, "_chunk int, hashes binary, checks binary, ids binary")
    schema = docs.selectExpr("*", "0L n_words", "0L n_removed").schema
    return by_chunk.cogroup(owners.groupBy("_chunk")).applyInArrow(without, schema)


def _check(each: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """32 more bits of the windows' hashes, independent of the first 64."""
    return _CHECK.hashes(each, at, at + length) >> np.uint64(32)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows begin to differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _without_words(words: Words, removed: np.ndarray) -> list[bytes]:
    """The texts without some words and the white space up to the next one."""
    until = np.append(words.starts[1:], len(words.bytes))
    until = np.minimum(until, words.text_starts[1:][words.text_of] - 1)[removed]
    change = np.zeros(len(words.bytes) + 1, np.int8)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, until, -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    left = np.concatenate(([0], np.cumsum(keep)))[words.text_starts]
    kept = words.bytes[keep].tobytes()
    return [kept[a : b - 1] for a, b in zip(left.tolist(), left[1:].tolist())]
