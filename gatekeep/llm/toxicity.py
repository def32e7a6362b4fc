"""Toxicity of texts by bags of subwords: embeddings averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekeep.llm.batches import blocks_of, pack, stretches, text_blocks, unpack

BUCKETS = 1 << 17
#: Bytes of a subword, the white space at a word's ends included.
LENGTHS = (4, 5, 6)
_FOLD = np.full(256, 32, np.uint8)  # letters in lower case and digits; all else parts words
for _part in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256))):
    _FOLD[list(_part)] = list(_part)
_FOLD[65:91] = _FOLD[97:123]


def _subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the text and the bucket of every subword, in the order of the texts."""
    joined = np.append(np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8), np.full(8, 32, np.uint8))
    folded = _FOLD[joined]
    spaces = np.concatenate(([0], np.cumsum(folded == 32, dtype=np.int32)))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    n = len(folded) - 8
    rolled = folded[:n].astype(np.uint32)
    for length in range(2, max(LENGTHS) + 1):
        rolled *= np.uint32(0x01000193)
        rolled += folded[length - 1 : n + length - 1]
        if length in LENGTHS:
            whole = np.flatnonzero(spaces[length - 1 : n + length - 1] == spaces[1 : n + 1])
            hashed = rolled[whole] ^ rolled[whole] >> np.uint32(15)
            buckets = (hashed * np.uint32(0x2C1B3C6D) >> np.uint32(15)).astype(np.int32)
            yield np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(whole, ends), prepend=0)), buckets


class Bags(NamedTuple):
    """Labelled texts as bags: distinct buckets of each text with their shares of its subwords."""

    buckets: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[tuple[np.ndarray, np.ndarray]]) -> Bags:
        """What :func:`bag` returns for some texts."""
        sizes = np.array([len(x) for x, _ in texts], np.int64)
        buckets, shares = np.empty(sizes.sum(), np.int32), np.empty(sizes.sum(), np.float32)
        for (x, n), end in zip(texts, np.cumsum(sizes).tolist()):
            buckets[end - len(x) : end], shares[end - len(x) : end] = x, n / n.sum()
        return cls(buckets, shares, sizes)

    def only(self, chosen: np.ndarray) -> Bags:
        """The bags for which ``chosen`` is true."""
        rows = np.repeat(chosen, self.sizes)
        return Bags(self.buckets[rows], self.shares[rows], self.sizes[chosen])

    def odds(self, parts: np.ndarray) -> np.ndarray:
        """The log odds of each text."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(row, self.shares * parts[self.buckets], len(self.sizes)) + parts[-1]


def bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's subwords, and how many fall into each."""
    counts = np.zeros(BUCKETS, np.int64)
    for stretch in stretches(text):
        for _, buckets in _subwords([stretch]):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        buckets, counts = zip(*((pack(x, True), pack(n)) for x, n in map(bag, texts)))
        columns = [batch.column("doc_id"), batch.column("toxic"), pa.array(buckets), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "buckets", "counts"])


def train(
    bags: Bags, toxic: np.ndarray, width: int = 4, steps: int = 800, batch: int = 64, rate: float = 0.1,
    scale: float = 100.0, seed: int = 7,
) -> np.ndarray:
    """Fit subword embeddings and a softmax over their average together.

    Returns each bucket's part in the log odds, the bias last: the softmax is
    linear, so a text's log odds are the average of its subwords' parts.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.01, (BUCKETS, width)).astype(np.float32)
    softmax = rng.normal(0, 1, (width, 2)).astype(np.float32)
    bias = np.log(np.bincount(toxic, minlength=2) + 1.0).astype(np.float32)
    seen = [np.full(x.shape, 1e-4, np.float32) for x in (embedding, softmax, bias)]
    starts = np.cumsum(bags.sizes) - bags.sizes

    def step(weights, squares, at, gradient):
        squares[at] += gradient**2
        weights[at] -= rate * gradient / np.sqrt(squares[at])

    epochs = -(-steps * batch // len(toxic))
    for order in (rng.permutation(len(toxic)) for _ in range(epochs)):
        for chosen in np.split(order, range(batch, len(order), batch)):
            sizes = bags.sizes[chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            at = np.arange(len(row)) + np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes)
            buckets, shares = bags.buckets[at], bags.shares[at] * np.float32(scale)
            average = np.stack([np.bincount(row, shares * embedding[buckets, k], len(chosen)) for k in range(width)], 1)
            odds = average @ softmax + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), toxic[chosen]] -= 1
            error /= len(chosen)
            back = error @ softmax.T
            step(softmax, seen[1], slice(None), average.T @ error)
            step(bias, seen[2], slice(None), error.sum(0))
            used, place = np.unique(buckets, return_inverse=True)
            step(embedding, seen[0], used, np.stack([np.bincount(place, shares * back[row, k]) for k in range(width)], 1))
    return np.append(embedding @ (softmax[:, 1] - softmax[:, 0]) * scale, bias[1] - bias[0]).astype(np.float32)


def _odds(texts: list[bytes], parts: np.ndarray) -> np.ndarray:
    """The log odds of each text: the average of its subwords' parts, and the bias.

    Long texts are added up stretch by stretch, since no subword goes beyond a word.
    """
    cut = [list(stretches(text)) for text in texts]
    text_of = np.repeat(np.arange(len(texts)), [len(x) for x in cut])
    total, n, first = np.zeros(len(texts)), np.zeros(len(texts)), 0
    for block in blocks_of(list(chain.from_iterable(cut))):
        owner = text_of[first : first + len(block)]
        for part_of, buckets in _subwords(block):
            total += np.bincount(owner[part_of], parts[buckets], len(texts))
            n += np.bincount(owner[part_of], minlength=len(texts))
        first += len(block)
    return total / np.maximum(n, 1) + parts[-1]


def calibrate(odds: np.ndarray, toxic: np.ndarray, weights: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and offset that turn log odds into well-founded ones, by weighted logistic regression."""
    n = np.bincount(toxic, minlength=2)
    target = np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))  # smoothed, as few rows may part cleanly
    middle, spread = odds.mean(), max(odds.std(), 1e-9)
    x = np.stack(((odds - middle) / spread, np.ones(len(odds))), 1)

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return float(weights @ (np.logaddexp(0, z) - target * z)) + 1e-3 * float(fit @ fit)

    fit = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -500, 500)))
        slope = x.T @ (weights * (p - target)) + 2e-3 * fit
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit - step
    factor = max(fit[0], 1e-6) / spread
    return factor, fit[1] - factor * middle


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> np.ndarray:
    """Fit on labelled texts (``labels``: doc_id, toxic 0 or 1), at most ``per_class`` of either label.

    The sample is the labels whose hashed ids come first.  Four fifths
    train the model; the rest sets the slope and bias of its log odds, weighted
    by how often each label occurs among all ``labels``.  Without examples of both
    labels every text scores the share of toxic ones, 0 if there are none.
    """
    known = labels.selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic").where("toxic in (0, 1)")
    known = known.where("doc_id is not null")
    n = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return np.append(np.zeros(BUCKETS), 20.0 if 1 in n else -20.0).astype(np.float32)
    sample = [known.where(f"toxic = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))  # 2 * per_class short rows at most
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    rows = rows.mapInArrow(_bags, "doc_id long, toxic int, buckets binary, counts binary")  # short, whatever the texts
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.buckets, r.counts))
    toxic = np.array([r.toxic for r in rows], np.int64)
    held = np.zeros(len(rows), bool)
    for k in (0, 1):
        held[np.flatnonzero(toxic == k)[::5]] = True  # a fifth of either label sets slope and bias
    if min(np.bincount(toxic[~held], minlength=2)) == 0:
        return np.append(np.zeros(BUCKETS), np.log(n[1] / n[0])).astype(np.float32)
    bags = Bags.of([(unpack(r.buckets, True).astype(np.int32), unpack(r.counts).astype(np.int32)) for r in rows])
    parts = train(bags.only(~held), toxic[~held])
    share = np.array([n[0], n[1]]) / np.bincount(toxic[held], minlength=2)
    weights = share[toxic[held]] * held.sum() / (n[0] + n[1])
    slope, offset = calibrate(bags.only(held).odds(parts), toxic[held], weights)
    parts *= slope
    parts[-1] += offset
    return parts


def toxicity(text: Column | str, parts: np.ndarray) -> Column:
    """The probability from 0 to 1 that a text is toxic; a null or empty text has that of the bias alone."""

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        odds = np.concatenate([np.zeros(0), *(_odds(block, parts) for _, block in text_blocks([batch]))])
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return F.arrow_udf(score, "double").asNondeterministic()(text)  # so that it runs once where it is used twice
