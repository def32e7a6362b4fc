"""Aligns the tokens of two tokenizers on the same texts.

Both cut a text into tokens.  Where a token of each ends at the same byte, a group
of tokens ends; all tokens of a group are linked with each other.  How many
documents link two ids tells which ids mean the same in both vocabularies.

Neither tokenizer joins letters with the white space after them, so a word with the
white space before it has the same tokens everywhere.  Every distinct one is encoded
and aligned once, and its tokens and links are looked up by its hash from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.llm.batches import squeeze, text_blocks, unsqueeze
from gatekeep.llm.tokens import Numbering, flat_ids, numbered, runs
from gatekeep.llm.words import Words
from gatekeep.session import scratch_path

#: Bytes of text whose links share a list of id pairs.
CHUNK_BYTES = 16_000_000
_END = np.iinfo(np.int64).max
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_ends(a: np.ndarray, b: np.ndarray, work: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token is in, from the ascending ends of two tokenizers' tokens.

    The ends are merged as along a path through the table of both: a binary
    search on every ``work``-th diagonal finds where the path crosses it, which
    parts the path into pieces of equal work that need nothing of each other.
    All pieces advance together, one end a step, and note where both tokenizers
    end; the counts of the pieces before a piece then number its groups.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    padding = np.full(work, _END)
    a, b = np.concatenate(([-1], a, padding)), np.concatenate((b, padding))  # a[i] is now the end before the i-th
    i, j = low, diagonal - low
    from_a, closes = np.zeros((2, work, len(diagonal)), bool)
    for step in range(work):
        take = a[i + 1] <= b[j]
        from_a[step], closes[step] = take, ~take & (a[i] == b[j])
        i, j = i + take, j + ~take
    within, in_piece = np.cumsum(closes, axis=0) - closes, closes.sum(axis=0)
    group = (within + np.cumsum(in_piece) - in_piece).T.ravel()[:total]
    from_a = from_a.T.ravel()[:total]
    return group[from_a], group[~from_a]


class Vocabulary:
    """The bytes of each id, their lengths, and the id as text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        digits = [str(i).encode() for i in range(len(tokens))]
        self.n_digits = np.fromiter(map(len, digits), np.int64, len(digits))
        self.width = max(map(len, digits)) + 1
        self.digits = np.frombuffer(b"".join(x.ljust(self.width) for x in digits), np.uint8).reshape(-1, self.width)


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of a byte-level vocabulary, which writes each byte as a printable character of its own."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]


def piece_tokens(model) -> list[bytes]:
    """The bytes of a sentence-piece vocabulary: U+2581 is a space and <0xHH> a byte."""
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]


class Aligned(NamedTuple):
    """Texts' tokens and groups: counts by text, the groups as text, and the links as numbers of id pairs."""

    counts: np.ndarray
    groups: list[bytes]
    text_of: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes texts with a byte-level and a sentence-piece tokenizer and aligns the tokens."""

    def __init__(self, byte_file: str, piece_file: str, most: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self._a.encode_special_tokens = True
        self.a, self.b = Vocabulary(byte_level_tokens(self._a)), Vocabulary(piece_tokens(self._b))
        self._space, self._most = self._b.piece_to_id("▁"), most
        self._forget()

    def _forget(self) -> None:
        self._known, self._pairs, self.pairs = Numbering(), Numbering(), np.zeros(0, np.uint64)
        self._counts = np.zeros((len(_COUNTS), 0), np.int64)
        self._usable, self._alone = np.zeros((2, 0), bool)
        self._groups: list[bytes] = []
        self._ends, self._links, self._times = np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self._known) > self._most or len(self._links) > 16 * self._most

    def forget_if_full(self) -> None:
        """Start the tables anew, with other numbers of pairs, if they have grown too large."""
        if self.full:
            self._forget()

    def align(self, texts: list[bytes]) -> Aligned:
        """Align texts; those that a tokenizer doesn't render byte for byte have no tokens."""
        words = Words([b" " + text if text else b"" for text in texts])
        upto = words.text_starts[1:] - 1
        last = np.concatenate(([0], words.ends))[words.first[1:]] * (words.counts > 0)
        last = np.maximum(last, words.text_starts[:-1])
        tail = np.flatnonzero(last < upto)  # white space after the last word
        starts = np.concatenate((np.concatenate(([0], words.ends[:-1]))[: len(words.ends)], last[tail]))
        first = words.first[:-1][words.counts > 0]
        starts[first] = words.text_starts[:-1][words.counts > 0]
        ends, text_of = np.concatenate((words.ends, upto[tail])), np.concatenate((words.text_of, tail))
        order = np.argsort(text_of, kind="stable")
        number, text_of = self._numbers(words.bytes, starts[order], ends[order]), text_of[order]
        # Texts are taken whole where white space that only Unicode knows may belong together with what follows, or
        # where a part alone isn't rendered.
        whole = np.flatnonzero(np.bincount(text_of[self._alone[number]], minlength=len(texts)))
        if len(whole):
            others = ~np.isin(text_of, whole)
            both = np.concatenate((text_of[others], whole))
            order = np.argsort(both, kind="stable")
            number = np.concatenate((number[others], self._numbers(words.bytes, words.text_starts[:-1][whole], upto[whole])))
            number, text_of = number[order], both[order]
        usable = np.bincount(text_of[~self._usable[number]], minlength=len(texts)) == 0
        number, text_of = number[usable[text_of]], text_of[usable[text_of]]
        cuts = np.searchsorted(text_of, np.arange(len(texts) + 1)).tolist()
        parts = list(map(self._groups.__getitem__, number.tolist()))
        sizes = self._ends[number + 1] - self._ends[number]
        links = runs(self._ends[number], sizes)
        return Aligned(
            np.stack([np.bincount(text_of, row[number], len(texts)).astype(np.int64) for row in self._counts]),
            [b"".join(parts[a:b])[:-1] for a, b in zip(cuts, cuts[1:])],
            np.repeat(text_of, sizes), self._links[links], self._times[links],
        )

    def _numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        number, new = numbered(self._known, data, starts, ends)
        if new:
            self._learn(new)
        return number

    def _learn(self, spans: list[bytes]) -> None:
        """Encode and align stretches that begin with white space."""
        a, b = self._ids_a(spans), self._ids_b(spans)
        same = lambda ids, tokens, span: b"".join(map(tokens.__getitem__, ids)) == span
        good = [same(x, self.a.tokens, s) and same(y, self.b.tokens, s) for x, y, s in zip(a, b, spans)]
        (ids_a, n_a), (ids_b, n_b) = (flat_ids([x if ok else [] for x, ok in zip(ids, good)]) for ids in (a, b))
        group_a, group_b = align_ends(np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b]))
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        span_of = np.repeat(np.arange(len(spans)), n_a)[np.cumsum(in_a) - 1] if n_groups else np.zeros(0, np.int64)
        by_span = lambda values: np.bincount(span_of, values, len(spans)).astype(np.int64)
        counts = np.stack((n_a, n_b, by_span(np.ones(n_groups)), by_span(in_a * in_b)))
        self._counts = np.concatenate((self._counts, counts), axis=1)
        self._usable = np.append(self._usable, good)
        self._alone = np.append(self._alone, [not ok or s.decode()[-1].isspace() and not s.isspace() for ok, s in zip(good, spans)])
        self._groups += self._as_text(ids_a, ids_b, group_a, group_b, in_a, in_b, n_a + n_b)
        # Distinct ids of each group with how often they occur, so that a long group gives few pairs.
        (group_a, ids_a, times_a), (group_b, ids_b, times_b) = (
            (key >> 32, key & 0xFFFFFFFF, times)
            for key, times in (np.unique(g << 32 | ids, return_counts=True) for g, ids in ((group_a, ids_a), (group_b, ids_b)))
        )
        n = np.bincount(group_b, minlength=n_groups)
        other = runs((np.cumsum(n) - n)[group_a], n[group_a])
        pairs = np.repeat(ids_a << 32, n[group_a]) | ids_b[other]
        keys, place = np.unique(pairs.astype(np.uint64), return_inverse=True)
        numbers, new = self._pairs.number(keys)
        self.pairs = np.append(self.pairs, keys[new])
        links = np.bincount(np.repeat(span_of[group_a], n[group_a]), minlength=len(spans))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(links)))
        self._links = np.append(self._links, numbers[place])
        self._times = np.append(self._times, np.repeat(times_a, n[group_a]) * times_b[other])

    def _as_text(self, ids_a, ids_b, group_a, group_b, in_a, in_b, sizes) -> list[bytes]:
        """The groups of each stretch: ids of one tokenizer, a bar, those of the other, and a semicolon."""
        width = max(self.a.width, self.b.width)
        rows, n_digits = np.zeros((len(ids_a) + len(ids_b), width), np.uint8), np.zeros(len(ids_a) + len(ids_b), np.int64)
        upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
        mark = np.full(len(rows), ord(","), np.uint8)
        for at, vocabulary, ids in (
            (np.arange(len(ids_a)) + (upto_b - in_b)[group_a], self.a, ids_a),
            (np.arange(len(ids_b)) + upto_a[group_b], self.b, ids_b),
        ):
            rows[at, : vocabulary.width], n_digits[at] = vocabulary.digits[ids], vocabulary.n_digits[ids]
        mark[upto_a + upto_b - in_b - 1], mark[upto_a + upto_b - 1] = ord("|"), ord(";")
        rows[np.arange(len(rows)), n_digits] = mark
        text = rows[np.arange(width) <= n_digits[:, None]].tobytes()
        cuts = np.concatenate(([0], np.cumsum(n_digits + 1)))[np.concatenate(([0], np.cumsum(sizes)))].tolist()
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _ids_a(self, spans: list[bytes]) -> list[list[int]]:
        """Ids of the byte-level tokenizer; stretches are encoded together and told apart by where they end."""
        encode = lambda texts: [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        out: list[list[int]] = []
        texts = [s.decode() for s in spans]
        for at in range(0, len(spans), 256):
            some = texts[at : at + 256]
            ids = encode(["".join(some)])[0] if not any(t[-1].isspace() for t in some) else []
            ends = np.cumsum(self.a.sizes[ids]) if ids else np.zeros(0, np.int64)
            until = np.cumsum([len(s) for s in spans[at : at + 256]])
            cuts = np.searchsorted(ends, until)
            if cuts[-1] < len(ends) and (ends[cuts] == until).all():
                cuts = [0, *(cuts + 1).tolist()]
                out += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                out += encode(some)
        return out

    def _ids_b(self, spans: list[bytes]) -> list[list[int]]:
        """Ids of the sentence-piece tokenizer, which puts a space of its own before each text.

        Other white space gets a line break after that space, which joins with nothing; both are left out again.
        """
        spaced = [s.startswith(b" ") for s in spans]
        ids = self._b.encode([s[1:].decode() if x else "\n" + s.decode() for x, s in zip(spaced, spans)], num_threads=1)
        return [(i or [self._space]) if x else i[2:] for x, i in zip(spaced, ids)]


@lru_cache(maxsize=1)
def shared_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(byte_file, piece_file)


_DOCUMENTS = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary, "
    "pairs array<long>, documents array<long>"
)
ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, whole_groups: bool = False) -> DataFrame:
    """How two tokenizers' tokens align in every row of ``docs`` (doc_id, text).

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links``
    the pairs of tokens that share a group.  The count of an id pair is in how
    many rows of ``docs`` it is linked: ``count_sum`` adds it up over a document's
    links, and ``n_best`` counts those links whose pair has the highest count of
    all pairs of its first id.  ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2,b3``, if ``whole_groups``, else the SHA-256 of that text.

    Null and empty texts, and those that a tokenizer doesn't render byte for
    byte, have no tokens: their numbers are 0 and ``groups`` is empty.  Rows that
    repeat a ``doc_id``, or have none, are documents of their own.

    Documents are dealt with in chunks.  A chunk lists its distinct pairs once,
    and Spark adds up the lists of all chunks, so links never become rows.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(byte_file, piece_file)
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0
        documents = np.zeros(0, np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            used = np.flatnonzero(documents)
            local = np.cumsum(documents > 0) - 1
            lists = [aligner.pairs[used].astype(np.int64)], [documents[used]]
            for ids, counts, groups, keys, times in held:
                cuts = np.searchsorted(keys >> 32, np.arange(len(ids) + 1)).tolist()
                links = local[keys & 0xFFFFFFFF]
                columns = [
                    pa.array([chunk] * len(ids), pa.int64()), ids, *map(pa.array, counts), pa.array(groups, pa.string()),
                    pa.array([squeeze(links[a:b], True) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([squeeze(times[a:b] - 1) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    *(pa.array([*x, *[None] * (len(ids) - len(x))], pa.list_(pa.int64())) for x in lists),
                ]
                lists = [], []  # on the chunk's first row only
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _DOCUMENTS.split(", ")])

        for batch, texts in text_blocks(batches):
            if aligner.full or size > CHUNK_BYTES:
                yield from flush()
                aligner.forget_if_full()
                chunk, held, size, documents = chunk + 1, [], 0, documents[:0]
            found = aligner.align(texts)
            keys = found.text_of << 32 | found.pairs
            distinct, times = np.unique(keys, return_counts=True)
            more = found.times > 1
            np.add.at(times, np.searchsorted(distinct, keys[more]), found.times[more] - 1)
            own = np.bincount(distinct & 0xFFFFFFFF, minlength=len(documents))
            own[: len(documents)] += documents
            documents, size = own, size + sum(map(len, texts))
            groups = [g.decode() if whole_groups or not g else sha256(g).hexdigest() for g in found.groups]
            held.append((batch.column("doc_id"), found.counts, groups, distinct, times))
        yield from flush()

    path = scratch_path(spark, "alignment")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    texts.mapInArrow(encode, _DOCUMENTS).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(_DOCUMENTS).parquet(path)
    listed = written.where("pairs is not null").selectExpr("chunk", "posexplode(arrays_zip(pairs, documents)) (link, pair)")
    counted = listed.selectExpr("chunk", "link", "pair.pairs pair", "sum(pair.documents) over (partition by pair.pairs) n")
    highest = counted.groupBy(F.expr("pair >> 32 a")).agg(F.max("n").alias("most"))  # a row for each id of the vocabulary
    known = counted.withColumn("a", F.expr("pair >> 32")).join(F.broadcast(highest), "a").selectExpr("chunk + 0 of_chunk", "link", "n", "n = most best")

    def add_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        n, best = np.zeros((2, len(known)), np.int64)
        link = known["link"].to_numpy()
        n[link], best[link] = known["n"].to_numpy(), known["best"].to_numpy()
        sums = np.zeros((2, len(documents)), np.int64)
        for i, (links, times) in enumerate(zip(documents["links"].to_pylist(), documents["times"].to_pylist())):
            links, times = unsqueeze(links, True).astype(np.int64), unsqueeze(times).astype(np.int64) + 1
            sums[:, i] = times @ best[links], times @ n[links]
        names = [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")]
        return pa.table({"n_best": sums[0], "count_sum": sums[1]} | {c: documents[c] for c in names if c in documents.column_names}).select(names)

    rows = written.drop("pairs", "documents")
    return rows.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(add_up, ALIGNED_SCHEMA)
