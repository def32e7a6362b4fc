"""The language model against one that looks every token up in plain dictionaries."""

import random
from collections import Counter, defaultdict
from math import isclose, log10

import pytest

from gatekeep.llm.language_model import discounts, score_documents


class PlainKatz:
    """Katz backoff over lists of tokens, one word at a time."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in t)
        self.pairs = defaultdict(Counter)
        for text in texts:
            for before, word in zip(["", *text], text):
                self.pairs[before][word] += 1
        count = lambda values: [sum(v == r for v in values) for r in range(1, 7)]
        self.n = sum(self.words.values())
        self.one = discounts(count(self.words.values()))
        self.two = discounts(count([n for after in self.pairs.values() for n in after.values()]))

    @staticmethod
    def shares(counts, ratios):
        """Each item's part, and what is left for unseen ones."""
        kept = {w: n * (ratios[n] if n < len(ratios) else 1) for w, n in counts.items()}
        total = sum(counts.values())
        total += all(n >= len(ratios) for n in counts.values())
        return {w: k / total for w, k in kept.items()}, 1 - sum(kept.values()) / total

    def single(self, word):
        seen, left = self.shares(self.words, self.one)
        return seen.get(word, left)

    def after(self, before, word):
        if before not in self.pairs:
            return self.single(word)
        seen, left = self.shares(self.pairs[before], self.two)
        if word in seen:
            return seen[word]
        return left / (1 - sum(map(self.single, seen))) * self.single(word)

    def score(self, text):
        return sum(log10(self.after(before, word)) for before, word in zip(["", *text], text))

    def base(self, text):
        return sum(log10((self.words[w] + 0.5) / (self.n + 0.5 * (len(self.words) + 1))) for w in text)


def sample(n):
    rng, words = random.Random(3), [f"w{i}" for i in range(80)]
    for i in range(n):
        yield i, " ".join(words[int(79 * rng.random() ** 3)].title() for _ in range(rng.randrange(60)))


@pytest.mark.parametrize("chunk", [3_000, 16_000_000])
def test_scores_equal_those_of_plain_dictionaries(spark, chunk):
    rows = [*sample(300), (1_000, None), (1_001, ""), (1_002, "Näive \x00 W1\tw1\n\nw2 "), (1_002, "w1 w2"), (None, "unseen w3")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, score string, chunk int")
    found = score_documents(docs.repartition(4), "doc_id % 5 <> 1", chunk_bytes=chunk).collect()
    lower = lambda text: [*(text or "").lower().split(), "\n"]
    model = PlainKatz([lower(t) for i, t in rows if i is not None and i % 5 != 1])
    assert isclose(sum(model.after("w1", w) for w in [*model.words, "none"]), 1)
    expected = sorted((i is None, i or 0, len(lower(t)), model.base(lower(t)), model.score(lower(t))) for i, t in rows)
    scores = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.base_score, r.score) for r in found)
    assert len(scores) == len(rows) and {r.train_tokens for r in found} == {model.n}
    for one, other in zip(scores, expected):
        assert all(isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(one, other)), (one, other)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.score) for r in score_documents(docs, "false").collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
    assert score_documents(docs.limit(0)).count() == 0
