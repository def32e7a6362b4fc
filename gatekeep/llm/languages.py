"""Languages of texts, as mixtures of n-gram models."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatekeep.llm.batches import text_blocks

BUCKETS = 4096
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)  # ASCII: letters in lower case, all else a space
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def grams(texts: list[bytes]) -> np.ndarray:
    """How often each text has each bucket of three-byte grams (texts x buckets), gaps between words as one space."""
    folded = _FOLD[np.frombuffer(b" ".join([*texts, b"  "]), np.uint8)]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    keep = np.append(True, (folded[1:] != 32) | (folded[:-1] != 32))
    row = np.repeat(np.arange(len(texts) + 1), np.diff(ends, prepend=0, append=len(folded)))[keep]
    letters = folded[keep].astype(np.uint32)
    hashed = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA77) + letters[2:]
    buckets = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0xC2B2AE3D) >> np.uint32(20)
    counts = np.bincount(row[:-2] * BUCKETS + buckets, minlength=(len(texts) + 1) * BUCKETS)
    return counts.reshape(-1, BUCKETS)[: len(texts)]


class Models(NamedTuple):
    """Gram probabilities by language (languages x buckets)."""

    languages: list[str]
    chances: np.ndarray


def learn_languages(docs: DataFrame, smoothing: float = 0.5) -> Models:
    """Count the grams of every text in ``docs`` by its ``lang``; rows without one teach nothing.

    What reaches the driver is one number per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, texts in text_blocks(batches):
            languages = np.array(rows.column("lang").to_pylist(), object)
            for language in set(languages):
                chosen = [texts[i] for i in np.flatnonzero(languages == language)]
                for i in range(0, len(chosen), 256):
                    totals[language] = totals.get(language, 0) + grams(chosen[i : i + 256]).sum(0)
        for language, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([language] * len(used), pa.string()), "bucket": pa.array(used), "n": pa.array(n[used])}
            )

    known = docs.selectExpr("cast(lang as string) lang", "text").where("lang is not null and text is not null")
    rows = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg({"n": "sum"}).collect()
    languages = sorted({row.lang for row in rows})
    counts = np.full((len(languages), BUCKETS), smoothing)
    for language, bucket, n in rows:
        counts[languages.index(language), bucket] += n
    return Models(languages, counts / counts.sum(1, keepdims=True))


def mixtures(counts: np.ndarray, chances: np.ndarray, rounds: int = 8, penalty: float = 2.0) -> np.ndarray:
    """Each text's shares of the languages (texts x languages).

    Expectation-maximisation finds the shares that make a text's grams
    likeliest.  The language with the smallest share then leaves as long as
    that costs less log likelihood than ``penalty`` times the log of the number
    of grams, which every language in the set is charged.
    """
    counts, chances = counts.astype(np.float32) + np.float32(1e-6), chances.astype(np.float32)  # no row is all zero
    n = np.maximum(counts.sum(1, keepdims=True), 1)
    charge = penalty * np.log(n[:, 0] + 1)

    def fit(shares: np.ndarray, counts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds if chances.shape[0] > 1 else 0):
            shares = shares * ((counts / (shares @ chances)) @ chances.T) / n
            shares = np.maximum(shares, 1e-9 * (shares > 0))
            shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
        return shares, np.einsum("ij,ij->i", counts, np.log(shares @ chances))

    best, likelihood = fit(np.full((len(counts), len(chances)), 1 / len(chances), np.float32), counts, n)
    open_ = np.arange(len(counts))
    for _ in range(len(chances) - 1):
        fewer = best[open_]
        fewer[np.arange(len(open_)), np.where(fewer > 0, fewer, np.inf).argmin(1)] = 0
        fewer, with_fewer = fit(fewer / fewer.sum(1, keepdims=True), counts[open_], n[open_])
        better = with_fewer + charge[open_] >= likelihood[open_]
        open_ = open_[better]
        best[open_], likelihood[open_] = fewer[better], with_fewer[better]
    return best


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def predict_languages(docs: DataFrame, models: Models) -> DataFrame:
    """doc_id, lang_pred, score and languages of every row of ``docs`` (doc_id, text).

    ``lang_pred`` has the largest share of the text and ``score`` is that share;
    ``languages`` maps every language of the text to its share.  A text that is
    null or has no letter is ``und`` with score 0, as is any text where nothing
    was learned.
    """
    languages, chances = models

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for rows, texts in text_blocks(batches):
            best, score, mixed = [], [], []
            for i in range(0, len(texts), 128):
                some = texts[i : i + 128]
                lettered = np.fromiter(map(_has_letter, some), bool, len(some)) & bool(languages)
                shares = np.zeros((len(some), len(names)))
                if lettered.any():
                    shares[lettered, :-1] = mixtures(grams([t for t, x in zip(some, lettered) if x]), chances)
                best += names[np.where(lettered, shares.argmax(1), -1)].tolist()
                score += np.minimum(shares.max(1), 1).tolist()
                mixed += [[(names[k], row[k]) for k in np.flatnonzero(row > 1e-3)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(best, pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array(mixed, pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string, double>"
    )
