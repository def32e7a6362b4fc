"""Merkle proofs against a tree built node by node."""

from hashlib import sha256

import pytest

from gatekeep.llm import queries
from gatekeep.llm.manifest import prove_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """All levels of the tree over some nodes, the lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def proofs(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in rows if r[1] == s]) for s in sources}
    top = climb([trees[s][-1][0] for s in sources])
    out = {}
    for s in sources:
        for i, row in enumerate(r for r in rows if r[1] == s):
            node, place, siblings = leaf(changed(row)), i, []
            for levels, start in ((trees[s], i), (top, sources.index(s))):
                place = start
                for level in levels[:-1]:
                    run = level[place // 16 * 16 : place // 16 * 16 + 16]
                    slot = place % 16
                    siblings += run[:slot] + run[slot + 1 :]
                    node = digest(*run[:slot], node, *run[slot + 1 :])
                    place //= 16
            out[row[0]] = (leaf(row), trees[s][-1][0], top[-1][0], "".join(siblings), node)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("height", [1, 3])  # blocks of 16 leaves make trees of several stages
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    rows = [(i, f"s{min(i % 40, 20)}", "en", i, f"Text É {i}") for i in range(-300, 700)]
    rows += [(9_000 + i, "t", "en", i, "") for i in range(16 * 16 + 1)]
    rows += [(5_000, None, None, None, None), (5_001, None, "de", 0, ""), (5_002, "", "de", 3, "A\x00b")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = prove_documents(docs, "if(doc_id % 3 = 0, lower(text), text)", height).collect()
    expected = proofs(rows, lambda r: (*r[:4], r[4].lower()) if r[0] % 3 == 0 and r[4] else r)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded_root) for r in found} == expected
    assert len(found) == len(rows)


def test_single_documents_repeated_ids_and_no_documents(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x")], SCHEMA).selectExpr("*", "'other' digest", "1 position", "2 tree")
    row = prove_documents(one).first()
    assert (row.leaf, row.subroot, row.root, row.proof) == (leaf((1, "a", "en", 1, "x")),) * 3 + ("",)
    twice = spark.createDataFrame([(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (None, "a", "en", 1, "x")], SCHEMA)
    assert {r.folded_root == r.root for r in prove_documents(twice).collect()} == {True}
    assert prove_documents(twice).count() == 3 and prove_documents(one.limit(0)).count() == 0


def test_lost_capitals_are_noticed(spark, odd):
    rows = queries.document_proofs(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert any(not r.verified for r in rows)
    assert all(r.verified or any("A" <= c <= "Z" for c in texts[r.doc_id]) for r in rows)
