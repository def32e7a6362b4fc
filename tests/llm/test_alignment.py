"""Alignment of two tokenizers against one that encodes whole texts and compares all pairs."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatekeep.llm.alignment import align_documents, align_ends, byte_level_tokens, piece_tokens
from gatekeep.llm.tokens import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "It's 12.5 km to Köln,  isn't it?\n\n\tYes.", "<|endoftext|> <s> <0x0A> plain", "", None, " ", "a ", "  two\n", "\n\nx",
    "no break   x  y", "tail ", "▁bar", "nul\x00l", "漢字かな交じり文。日本語 text", "😀😀 ok", "x" * 3000, "ab " * 400,
    "It's 12.5 km to Köln,  isn't it?\n\n\tYes.", "\x1c a\x1f b", "\r\nline\r\n", "é é ﬁ", "tokenization of unhappiness",
]


def whole_texts(rows):
    """Each document's groups of ids, from whole texts."""
    a, b = Tokenizer.from_file(tokenizer_file(FILES[0])), SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    a.encode_special_tokens = True
    tokens_a, tokens_b = byte_level_tokens(a), piece_tokens(b)
    for text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        whole = {b"".join(t[i] for i in ids) for t, ids in ((tokens_a, ids_a), (tokens_b, ids_b))}
        groups = []
        if text and whole == {(" " + text).encode()}:
            ends_a, ends_b = (np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((tokens_a, ids_a), (tokens_b, ids_b)))
            before = 0
            for end in sorted({*ends_a} & {*ends_b}):
                groups.append(([i for i, e in zip(ids_a, ends_a) if before < e <= end], [i for i, e in zip(ids_b, ends_b) if before < e <= end]))
                before = end
        yield groups


def brute_force(rows):
    documents = list(whole_texts(rows))
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in documents]
    count = Counter(pair for pairs in links for pair in set(pairs))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for groups, pairs in zip(documents, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
            sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs), text,
        )


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, chunk string")
    for whole in (True, False):
        found = align_documents(docs.repartition(3), *map(tokenizer_file, FILES), whole_groups=whole).collect()
        rows = {r.doc_id: tuple(r)[1:] for r in found}
        for i, expected in enumerate(brute_force(TEXTS)):
            text = expected[-1] if whole or not expected[-1] else sha256(expected[-1].encode()).hexdigest()
            assert rows[i] == (*expected[:-1], text), TEXTS[i]
        assert len(found) == len(TEXTS)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, *map(tokenizer_file, FILES)).count() == 0


@pytest.mark.parametrize("work", [1, 2, 7, 256])
def test_pieces_number_groups_as_one_merge_does(work):
    rng = np.random.default_rng(work)
    for n in (0, 1, 5, 700):
        a, b = (np.unique(np.append(rng.integers(1, 3 * n + 2, n), 3 * n + 2)) for _ in range(2))
        common = np.intersect1d(a, b)
        found = align_ends(a, b, work)
        assert all((np.searchsorted(common, x) == y).all() for x, y in zip((a, b), found))
    assert [len(x) for x in align_ends(np.zeros(0, np.int64), np.zeros(0, np.int64), work)] == [0, 0]
