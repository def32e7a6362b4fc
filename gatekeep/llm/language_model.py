"""Scores texts by a language model of word pairs with Katz backoff.

A word's probability after another comes from how often training texts have the two
in a row.  Rare pairs count for less than seen (Good-Turing), and what they lose is
shared by the words never seen there, in proportion to the words' own, likewise
discounted, probabilities; backoff weights make every history's probabilities add up
to exactly one.  All words unknown to the training texts are one word of their own.

Counts grow with the texts, so no task holds them all.  Texts are cut into chunks of
some megabytes.  A chunk lists its distinct words, later its distinct pairs, and sends
the parts of the lists to the tasks that own them; these add up the lists of all chunks
into the model's tables, and answer every chunk with the numbers it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.llm.batches import blocks_of, pack, stretches, text_blocks, unpack
from gatekeep.llm.words import Rolling, Words, mix
from gatekeep.session import scratch_path

#: Counts up to this one are discounted.
RARE = 5
_HASH = Rolling(0xD6E8FEB86659FD93)
_CHUNKS = "chunk long, words binary, tokens binary, doc_ids binary, sizes binary, learnt binary"
_WORDS = "chunk long, part int, totals binary, places binary, n_words long, spectrum array<long>, hot array<long>"
_PAIRS = "chunk long, part int, totals binary, rare binary, lower binary, spectrum array<long>, hot binary"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """By how much counts 0 to RARE are multiplied, from how many items occur 1 to RARE + 1 times.

    These are Katz's Good-Turing ratios.  Where too few items leave one of them
    outside 0 to 1, every count is reduced by the same part of an occurrence instead.
    """
    n, r = np.append(0, spectrum[: RARE + 1]).astype(float), np.arange(1, RARE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        top = (RARE + 1) * n[-1] / n[1]
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top)
    if not ((ratio > 0) & (ratio < 1)).all():
        ratio = 1 - (n[1] + 1) / (n[1] + 2 * n[2] + 2) / r
    return np.append(0, ratio)


class WordModel(NamedTuple):
    """What all tasks know of the training texts: their tokens, distinct words, and how rare counts are discounted."""

    n_tokens: int
    n_words: int
    ratios: np.ndarray

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Counts after the discount."""
        return counts * np.where(counts <= RARE, self.ratios[np.minimum(counts, RARE)], 1.0)

    def chances(self, counts: np.ndarray, unknown: float) -> np.ndarray:
        """The probabilities of words by their counts."""
        return np.where(counts > 0, self.kept(counts) / (self.n_tokens + (unknown < 0)), abs(unknown))


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' words with a zero, the end of text, after each text; and how many there are."""
    parts = [list(stretches(text.lower())) for text in texts]  # on bytes: A-Z only
    rows, counts = [], [np.zeros(0, np.int64)]
    for block in blocks_of(list(chain.from_iterable(parts))):
        words = Words(block)
        rows.append(_HASH.hashes(words.bytes, words.starts, words.ends))
        counts.append(words.counts)
    ends = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    ends = ends[np.cumsum([len(p) for p in parts], dtype=np.int64)]
    return np.insert(np.concatenate(rows), ends, np.uint64(0)), np.diff(ends, prepend=0) + 1


def _chunks(chunk_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into a sorted list of their chunk's words."""
    chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> pa.RecordBatch:
        hashes, ids, sizes, learnt = map(np.concatenate, zip(*held))
        words, tokens = np.unique(hashes, return_inverse=True)
        row = pack(words, True), pack(tokens), ids.tobytes(), pack(sizes), learnt.tobytes()
        return pa.RecordBatch.from_pydict(
            {"chunk": [chunk]} | {f.split()[0]: pa.array([x], pa.binary()) for f, x in zip(_CHUNKS.split(", ")[1:], row)}
        )

    for batch, texts in text_blocks(batches):
        hashes, sizes = _hashes(texts)
        ids = batch.column("row").to_numpy()
        held.append((hashes, ids, sizes, batch.column("learnt").to_numpy(zero_copy_only=False)))
        size += sum(map(len, texts))
        if size > chunk_bytes:
            yield flush()
            chunk, held, size = chunk + 1, [], 0
    if held:
        yield flush()


class Chunk:
    """A chunk's texts: distinct words, and tokens that are numbers of them."""

    def __init__(self, row: dict):
        self.number, self.words = row["chunk"], unpack(row["words"], True)
        self.tokens, self.sizes = (unpack(row[c]).astype(np.int64) for c in ("tokens", "sizes"))
        self.doc_ids, self.learnt = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["learnt"], bool)
        self.text_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.in_learnt = self.learnt[self.text_of]

    def pairs(self, totals: np.ndarray, numbers: np.ndarray, model: WordModel, hot: np.ndarray, n_parts: int):
        """The distinct pairs of a known word and the next one, by the part they belong to.

        Returns their keys, parts and the next words, and which of them each token
        ends (the number after the last for none).  The word before a text is its end.
        A history's pairs share a part, but those of hot ones are spread over all.
        """
        before = np.concatenate(([0], self.tokens[:-1]))  # a text follows the end of another, and word 0 is that end
        known = np.flatnonzero(totals[before] > 0)
        history = numbers[before[known]]
        keys = history.astype(np.uint64) * np.uint64(model.n_words + 1) + numbers[self.tokens[known]].astype(np.uint64)
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        history = history[first]
        dealt = np.where(np.isin(history, hot), keys, history.astype(np.uint64))
        parts = (mix(dealt * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(parts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        of_token = np.full(len(self.tokens), len(keys))
        of_token[known] = rank[place]
        return keys[order], parts[order], self.tokens[known[first[order]]], of_token


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def _spectrum(totals: np.ndarray) -> list[int]:
    """How many items occur 1 to RARE + 1 times."""
    return np.bincount(totals[totals <= RARE + 1], minlength=RARE + 2)[1:].tolist()


def _merged(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The keys of some lists merged: distinct ones, where each of the lists' keys is among them, and their totals."""
    lists = [unpack(x, True) for x in table["keys"].to_pylist()]
    keys, first, place = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
    counts = np.concatenate([unpack(x) for x in table["counts"].to_pylist()])
    totals = np.bincount(place, counts, len(keys)).astype(np.int64)
    return np.split(place, np.cumsum([len(x) for x in lists])[:-1]), keys, first, totals


def score_documents(docs: DataFrame, learn: str = "true", chunk_bytes: int = 16_000_000) -> DataFrame:
    """The log10 probability of every row of ``docs`` (doc_id, text) under a model of those for which ``learn`` is true.

    Texts are in lower case (A-Z) and parted at ASCII white space; the end of a
    text is a token too.  ``n_known`` counts the tokens that training texts have;
    ``base_score`` is the score by single words, each counted half an occurrence
    more than seen; ``train_tokens`` is how many tokens the model has learnt from.

    A null text is an empty one, which has one token, its end.  Rows that repeat a
    ``doc_id``, or have none, are documents of their own.  Without training texts
    every token is unknown, and its probability is one.  Words and pairs are told
    apart by 64 bits.  ``chunk_bytes`` is how much text a task lists together.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    texts = docs.selectExpr("cast(doc_id as long) row", "text", f"coalesce({learn}, false) learnt")
    missing = np.iinfo(np.int64).min  # stands for no id
    texts.selectExpr(f"coalesce(row, {missing}) row", "text", "learnt").mapInArrow(partial(_chunks, chunk_bytes), _CHUNKS).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/chunks")
    chunks = spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks")
    n_parts = int(docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]) // chunk_bytes + 1
    bounds = [np.uint64((i << 64) // n_parts) for i in range(1, n_parts)]

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (Chunk(row) for batch in batches for row in batch.to_pylist()):
            counts = np.bincount(chunk.tokens[chunk.in_learnt], minlength=len(chunk.words))
            cuts = [0, *np.searchsorted(chunk.words, bounds).tolist(), len(chunk.words)]
            yield from _table("chunk long, part int, keys binary, counts binary", [
                (chunk.number, i, pack(chunk.words[a:b], True), pack(counts[a:b]))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ]).to_batches()

    def add_words(table: pa.Table) -> pa.Table:
        places, _, _, totals = _merged(table)
        number = np.cumsum(totals > 0)  # known words count from 1
        n, spectrum = int(number[-1]), [int(totals.sum()), *_spectrum(totals)]
        frequent = np.argsort(-totals, kind="stable")[:100]  # no more words than these can make a hundredth of a part
        hot = [x for i in np.sort(frequent).tolist() if totals[i] > 0 for x in (int(number[i]), int(totals[i]))]
        return _table(_WORDS, [
            (chunk, part, pack(totals[at]), pack(number[at]), n, *((None, None) if i else (spectrum, hot)))
            for i, (chunk, part, at) in enumerate(zip(table["chunk"].to_pylist(), table["part"].to_pylist(), places))
        ])

    listed = chunks.mapInArrow(list_words, "chunk long, part int, keys binary, counts binary")
    listed.groupBy("part").applyInArrow(add_words, _WORDS).write.parquet(f"{folder}/words")
    words = spark.read.schema(_WORDS).parquet(f"{folder}/words")
    parts = sorted(words.where("spectrum is not null").select("part", "n_words", "spectrum", "hot").collect())
    first = dict(zip([p.part for p in parts], np.cumsum([0, *(p.n_words for p in parts)]).tolist()))
    spectrum = np.sum([p.spectrum for p in parts], axis=0) if parts else np.zeros(RARE + 2, np.int64)
    model = WordModel(int(spectrum[0]), sum(p.n_words for p in parts), discounts(spectrum[1:]))
    lost = float((np.arange(1, RARE + 1) * spectrum[1 : RARE + 1]) @ (1 - model.ratios[1:]))
    # Words that all occur too often to be discounted leave one more occurrence to the unknown ones.
    unknown = lost / model.n_tokens if lost else -1 / (model.n_tokens + 1)
    hot = np.sort(np.array([
        first[p.part] + i for p in parts for i, n in zip(p.hot[::2], p.hot[1::2]) if n * 100 * n_parts > model.n_tokens
    ], np.int64))

    def known_words(chunk: Chunk, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Each word's total and number, 0 for unknown ones."""
        rows = sorted((r for r in replies.select(["part", "totals", "places"]).to_pylist() if r["places"]), key=lambda r: r["part"])
        totals = np.concatenate([unpack(r["totals"]) for r in rows]).astype(np.int64)
        numbers = np.concatenate([unpack(r["places"]).astype(np.int64) + first[r["part"]] for r in rows])
        return totals, np.where(totals > 0, numbers, 0)

    def list_pairs(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for chunk in map(Chunk, table.to_pylist()):
            totals, numbers = known_words(chunk, replies)
            keys, part, word, of_token = chunk.pairs(totals, numbers, model, hot, n_parts)
            counts = np.bincount(of_token[chunk.in_learnt], minlength=len(keys) + 1)
            cuts = np.searchsorted(part, np.arange(n_parts + 1)).tolist()
            out += [
                (chunk.number, i, pack(keys[a:b], True), pack(counts[a:b]), pack(totals[word[a:b]]))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ]
        return _table("chunk long, part int, keys binary, counts binary, next binary", out)

    def add_pairs(table: pa.Table) -> pa.Table:
        places, keys, at, totals = _merged(table)
        following = np.concatenate([unpack(x) for x in table["next"].to_pylist()]).astype(np.int64)[at]
        histories, history = np.unique(keys // np.uint64(model.n_words + 1), return_inverse=True)
        chances = np.where(totals > 0, model.chances(following, unknown), 0)
        lower = np.bincount(history, chances, len(histories))
        rare = np.stack([np.bincount(history[totals == r], minlength=len(histories)) for r in range(1, RARE + 1)])
        shared = np.isin(histories, hot)
        hot_sums = np.concatenate((histories[None, shared], rare[:, shared], lower[None, shared])).astype(float).tobytes()
        rows = []
        for i, (chunk, part, place) in enumerate(zip(table["chunk"].to_pylist(), table["part"].to_pylist(), places)):
            own = history[place]
            own = own[np.diff(own, prepend=-1) > 0]
            extra = (None, None) if i else (_spectrum(totals), hot_sums)
            rows.append((chunk, part, pack(totals[place]), pack(rare[:, own].ravel()), lower[own].tobytes(), *extra))
        return _table(_PAIRS, rows)

    by_chunk = chunks.groupBy("chunk")
    asked = words.selectExpr("chunk + 0 of_chunk", "part", "totals", "places")
    pairs = by_chunk.cogroup(asked.groupBy("of_chunk")).applyInArrow(
        list_pairs, "chunk long, part int, keys binary, counts binary, next binary"
    )
    pairs.groupBy("part").applyInArrow(add_pairs, _PAIRS).write.parquet(f"{folder}/pairs")
    answers = spark.read.schema(_PAIRS).parquet(f"{folder}/pairs")
    sums = answers.where("spectrum is not null").select("spectrum", "hot").collect()
    ratios = discounts(np.sum([r.spectrum for r in sums], axis=0) if sums else np.zeros(RARE + 1))
    pair_model = model._replace(ratios=ratios)
    hot_rare, hot_lower = np.zeros((RARE, len(hot))), np.zeros(len(hot))
    for part in (np.frombuffer(r.hot).reshape(RARE + 2, -1) for r in sums):
        at = np.searchsorted(hot, part[0].astype(np.int64))
        hot_rare[:, at] += part[1:-1]
        hot_lower[at] += part[-1]

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = [_scores(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0)] * 2)]
        for chunk in map(Chunk, table.to_pylist()):
            totals, numbers = known_words(chunk, replies)
            keys, _, _, of_token = chunk.pairs(totals, numbers, model, hot, n_parts)
            rows = sorted((r for r in replies.to_pylist() if not r["places"]), key=lambda r: r["part"])
            seen = np.concatenate([np.zeros(0, np.int64), *(unpack(r["totals"]).astype(np.int64) for r in rows)])
            rare = np.concatenate([np.zeros((RARE, 0)), *(unpack(r["rare"]).reshape(RARE, -1) for r in rows)], axis=1)
            lower = np.concatenate([np.zeros(0), *(np.frombuffer(r["lower"]) for r in rows)])
            history = (keys // np.uint64(model.n_words + 1)).astype(np.int64)
            parts = np.repeat(np.arange(len(rows)), [unpack(r["totals"]).size for r in rows])
            new = (np.diff(history, prepend=-1) != 0) | (np.diff(parts, prepend=-1) != 0)
            of_history = np.cumsum(new) - 1
            names = history[new]
            if (shared := np.isin(names, hot)).any():
                at = np.searchsorted(hot, names[shared])
                rare[:, shared], lower[shared] = hot_rare[:, at], hot_lower[at]
            total = _totals_of(names, numbers, totals)
            lost = ((np.arange(1, RARE + 1) * (1 - ratios[1:])) @ rare) if len(names) else np.zeros(0)
            total, lost = total + (lost == 0), np.where(lost == 0, 1.0, lost)  # one unseen follower more, as above
            weight = lost / total / (1 - lower)
            ones = model.chances(totals, unknown)[chunk.tokens]
            chances = ones.copy()
            some = np.flatnonzero(of_token < len(keys))
            pair = of_token[some]
            h = of_history[pair]
            chances[some] = np.where(seen[pair] > 0, pair_model.kept(seen[pair]) / total[h], weight[h] * ones[some])
            base = np.log10((totals + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
            add = lambda values: np.bincount(chunk.text_of, values, len(chunk.sizes))
            known = add(totals[chunk.tokens] > 0).astype(np.int64)
            out.append(_scores(chunk.doc_ids, chunk.sizes, known, add(base[chunk.tokens]), add(np.log10(chances))))
        return pa.concat_tables(out)

    replies = asked.selectExpr("*", "cast(null as binary) rare", "cast(null as binary) lower").unionByName(
        answers.selectExpr("chunk of_chunk", "part", "totals", "cast(null as binary) places", "rare", "lower")
    )
    scored = by_chunk.cogroup(replies.groupBy("of_chunk")).applyInArrow(score, SCORE_SCHEMA)
    return scored.withColumns({"doc_id": F.expr(f"nullif(doc_id, {missing})"), "train_tokens": F.lit(model.n_tokens).cast("long")})


def _totals_of(names: np.ndarray, numbers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The totals of known words by their numbers."""
    order = np.argsort(numbers, kind="stable")
    return totals[order[np.searchsorted(numbers[order], names)]].astype(float)


def _scores(*columns: np.ndarray) -> pa.Table:
    return pa.table({field.split()[0]: pa.array(column) for field, column in zip(SCORE_SCHEMA.split(", "), columns)})
