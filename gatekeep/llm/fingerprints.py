"""SimHash fingerprints and the documents they link."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gatekeep.llm.batches import BLOCK_BYTES, blocks_of, stretches, text_blocks
from gatekeep.llm.components import connected_components, merge_labels
from gatekeep.session import scratch_path

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints that one task compares with each other, about.
BLOCK = 2048


def shingle_parts(text: bytes, words: int) -> Iterator[bytes]:
    """A text in parts of about a block that have the text's shingles between them, each once."""
    if len(text) <= BLOCK_BYTES:
        yield text
        return
    held, whole = b"", True
    for stretch in stretches(text):
        held += stretch
        parts = held.split()
        if len(parts) >= words:
            yield held
            held, whole = b" ".join(parts[len(parts) - words + 1 :]), False
    if whole:
        yield held


def simhash(texts: list[bytes], words: int, seed: int = 42) -> np.ndarray:
    """A 64-bit fingerprint per text: a bit is set if it is in over half of the shingles' XXH64 hashes."""
    digest, cut = xxhash.xxh64_intdigest, [list(shingle_parts(text, words)) for text in texts]
    text_of = np.repeat(np.arange(len(texts)), [len(x) for x in cut])
    total, set_in, first = np.zeros(len(texts), np.int64), np.zeros((len(texts), 64), np.int64), 0
    for block in blocks_of(list(chain.from_iterable(cut))):
        hashes, sizes = [], []
        for text in block:
            parts = text.lower().split()  # on bytes: A-Z and ASCII white space only
            if len(parts) > words:
                shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
                own = [digest(s, seed) for s in shingles]
            else:
                own = [digest(b" ".join(parts), seed)] if parts else []
            hashes += own
            sizes.append(len(own))
        n = np.array(sizes, np.int64)
        owner = text_of[first : first + len(block)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            some = n > 0
            np.add.at(set_in, owner[some], np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int32))
        np.add.at(total, owner, n)
        first += len(block)
    return np.packbits(2 * set_in > total[:, None], axis=1, bitorder="little").view("<u8").ravel()


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) within a group that differ in at most ``radius`` bits.

    ``ends`` has for each fingerprint the index where its group ends.  Bit
    planes are stored upright: plane k holds bit k of 64 fingerprints in one
    word.  A fingerprint meets 64 others at a time: the planes that differ are
    added up in bitwise carry-save counters, which start so high that they run
    over once a distance exceeds the radius.  Words in which all 64 have run
    over are abandoned.
    """
    n = len(prints)
    lanes = np.zeros(-(-n // 64) * 64, np.uint64)
    lanes[:n] = prints
    by_bit = np.unpackbits(lanes.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    by_plane = np.packbits(by_bit.transpose(2, 0, 1), axis=2, bitorder="little")
    planes = np.ascontiguousarray(by_plane).view("<u8")[:, :, 0]
    first = np.arange(n) // 64
    n_words = (ends - 1) // 64 - first + 1
    upto = np.cumsum(n_words)
    width = max(1, radius.bit_length())
    for at in range(0, int(upto[-1]) if n else 0, 1 << 16):
        number = np.arange(at, min(at + (1 << 16), upto[-1]))
        one = np.searchsorted(upto, number, "right")
        word = first[one] + number - (upto - n_words)[one]
        over = ~_lanes_between(one + 1 - word * 64, ends[one] - word * 64)
        counters = [np.where((2**width - 1 - radius) >> k & 1, ALL, np.zeros_like(over)) for k in range(width)]
        for k in range(64):
            carry = planes[k, word] ^ (-(prints[one] >> np.uint64(k) & np.uint64(1)).astype(np.int64)).view(np.uint64)
            for c in range(width):
                counters[c], carry = counters[c] ^ carry, counters[c] & carry
            over |= carry
            if k % 8 == 7:
                alive = over != ALL
                one, word, over = one[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
        hit, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield one[hit], word[hit] * 64 + lane


def _lanes_between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Words with the bits from ``low`` up to before ``high`` set."""
    ones = lambda n: np.where(n >= 64, ALL, (np.uint64(1) << np.clip(n, 0, 63).astype(np.uint64)) - np.uint64(1))
    return ones(high) & ~ones(low)


def _links_in_blocks(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("prints")
            prints = groups.flatten().to_numpy().view(np.uint64)
            sizes = groups.value_lengths().to_numpy()
            labels = np.arange(len(prints))
            for a, b in near_pairs(prints, np.repeat(np.cumsum(sizes), sizes), radius):
                labels = merge_labels(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            pair = [pa.array(prints[x].view(np.int64)) for x in (linked, labels[linked])]
            yield pa.RecordBatch.from_arrays(pair, ["a", "b"])

    return link


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """(node, root) of all distinct ``fingerprint`` values that chains of near ones link.

    Of 2 + ``radius`` blocks of bits, two at least are equal in fingerprints
    that differ in ``radius`` bits, so fingerprints meet where two blocks
    agree.  Meeting places with more than :data:`BLOCK` fingerprints are split
    into parts of about that size, and every two parts are compared.
    """
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    block = [f"shiftrightunsigned(fingerprint, {a}) & {(1 << b - a) - 1}L" for a, b in zip(cuts, cuts[1:])]
    keys = [f"xxhash64({i}, {j}, {block[i]}, {block[j]})" for i, j in combinations(range(n), 2)]
    keyed = prints.selectExpr("fingerprint", f"explode(array({', '.join(keys)})) place")
    parts = keyed.groupBy("place").count().where("count > 1").selectExpr("place", f"ceil(count / {BLOCK}) parts")
    split = keyed.join(parts, "place").selectExpr(
        "place", "fingerprint", "pmod(xxhash64(fingerprint), parts) own", "explode(sequence(0L, parts - 1)) other"
    )
    blocks = split.selectExpr("place", "least(own, other) low", "greatest(own, other) high", "fingerprint")
    blocks = blocks.groupBy("place", "low", "high")
    met = blocks.agg({"fingerprint": "collect_list"}).selectExpr("`collect_list(fingerprint)` prints")
    return connected_components(met.mapInArrow(_links_in_blocks(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    Documents link where their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach.  A text with
    fewer than ``words`` words is one shingle; one without words, or null, has
    the fingerprint zero and links like any other.  Rows that repeat a
    ``doc_id`` share its component; null ids name no component.
    """
    spark = docs.sparkSession

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            prints = pa.array(simhash(texts, words).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    path = scratch_path(spark, "fingerprints")
    schema = "doc_id long, fingerprint long"
    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(fingerprint, schema).write.parquet(path)
    prints = spark.read.schema(schema).parquet(path)
    distinct = prints.groupBy("fingerprint").agg({"doc_id": "min"}).withColumnRenamed("min(doc_id)", "first")
    roots = linked_fingerprints(distinct, radius).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) root"
    )
    lowest = rooted.groupBy("root").agg({"first": "min"}).withColumnRenamed("min(first)", "component_id")
    return prints.join(rooted.join(lowest, "root"), "fingerprint").select("doc_id", "fingerprint", "component_id")
