"""The operators on Spark, on small tables that hold the odd cases."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from gatekeep.llm import queries, repeats
from gatekeep.llm.components import connected_components
from gatekeep.llm.embeddings import link_embeddings
from gatekeep.llm.fingerprints import near_duplicates
from gatekeep.llm.leaks import find_leaks, without_leaks
from gatekeep.llm.packing import pack_documents
from gatekeep.llm.repeats import remove_repeats
from gatekeep.llm.shards import shard_by_bytes
from gatekeep.llm.token_files import read_documents, write_token_files
from gatekeep.llm.tokens import TextEncoder, tokenizer_file
from gatekeep.session import scratch_path

PASSAGE = " ".join(f"shared{i}" for i in range(20))
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
ROWS = [
    (1, f"start {PASSAGE} end", "en"),
    (2, f"other  words\n{PASSAGE} and more", "en"),
    (3, f"start {PASSAGE} end", "de"),
    (3, f"start {PASSAGE} end", "de"),
    (4, None, "fr"),
    (5, "", None),
    (6, LONG, "en"),
    (None, f"x {PASSAGE}", "en"),
]


@pytest.fixture
def docs(spark):
    """Documents with a column that is named like one the operators add."""
    return spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, lang string, n_words int")


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(100, 99), (99, 101), (5, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 10) for i in range(11, 41)} | {(100, 99), (101, 99)}


def test_pieces_rebuild_every_document(docs):
    rows = pack_documents(docs, tokenizer_file(), end_id=2, size=512).collect()
    encoder = TextEncoder(tokenizer_file())
    parts, filled = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    for r in sorted(rows, key=lambda r: r.start):
        parts[r.doc_id] += r.ids
    for doc_id, text, _ in (r for r in ROWS if r[0] != 3):
        ids = encoder.encode([(text or "").encode()])[0].astype("<u4")
        assert parts[doc_id] == np.append(ids, np.uint32(2)).astype("<u4").tobytes()
    assert max(filled.values()) <= 512


def test_token_files_return_every_document_in_order(spark, docs):
    folder = scratch_path(spark, "test-tokens")
    manifest = write_token_files(docs, folder, tokenizer_file(), end_id=1, length=16).collect()
    rows = sorted(read_documents(spark, manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    encoder, texts = TextEncoder(tokenizer_file()), {i: t for i, t, _ in ROWS}
    for r in rows:
        ids = np.append(encoder.encode([(texts[r.doc_id] or "").encode()])[0], 1).astype("<u4")
        assert r.ids == ids.tobytes()


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates(docs).collect()
    component = defaultdict(set)
    for r in found:
        component[r.doc_id].add(r.component_id)
    assert len(found) == len(ROWS)
    assert component[1] == component[3] == {1} and component[4] == component[5] == {4} and component[6] == {6}


def removed_by_brute_force(rows, length):
    first, out = {}, []
    words = [(i if i is not None else 10**18, (t or "").split()) for i, t, _ in rows]
    for i, w in words:
        for k in range(len(w) - length + 1):
            first[tuple(w[k : k + length])] = min(first.get(tuple(w[k : k + length]), i), i)
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(length)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("chunk", [1_000, 16_000_000])
def test_repeats_equal_brute_force(docs, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    rows = remove_repeats(docs, length=13).collect()
    found = sorted((r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in rows)
    assert found == removed_by_brute_force(ROWS, 13)
    assert [r.text for r in rows if r.doc_id == 4] == [None]
    assert [r.text for r in rows if r.doc_id == 2] == ["other  words\nand more"]


def test_repeats_stay_with_the_smallest_of_negative_ids(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 100)
    rows = [(i, f"number {i} {PASSAGE}", "en") for i in (-(2**62), -5, -1, 0, 7, 2**40)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, lang string"), length=13).collect()
    assert {r.doc_id for r in found if r.n_removed == 0} == {-(2**62)}


def test_leaks_and_the_documents_without(spark, docs):
    benchmark = spark.createDataFrame([(9, PASSAGE), (9, PASSAGE), (8, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, 9) for i in (1, 2, 3, None)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6}


def test_shards_are_contiguous_and_even(spark):
    docs = spark.range(2_000).selectExpr("id doc_id", "repeat('é', int(id % 50)) text")
    rows = sorted(shard_by_bytes(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == list(range(2_000))
    assert all(r.size == 2 * (r.doc_id % 50) + 1 for r in rows)
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 100
    assert all([r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows))) for k in range(4))


def test_one_long_embedding_does_not_hide_links_of_short_ones(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1500, 8)) * np.geomspace(1, 0.2, 8)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base + 0.19 * (step := rng.normal(size=base.shape)) / np.linalg.norm(step, axis=1, keepdims=True)
    vectors = np.vstack((base, near / np.linalg.norm(near, axis=1, keepdims=True)))
    rows = [*((i, 1, v.tolist()) for i, v in enumerate(vectors)), (9_999, 1, rng.normal(size=1536).tolist())]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    links = int((vectors @ vectors.T >= 0.98).sum()) - len(vectors)
    assert 0.998 * links <= sum(r.n_links for r in found) <= links


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = np.repeat(rng.normal(size=(60, 16)), 5, axis=0)
    vectors = base + rng.normal(size=base.shape) * 0.12
    vectors[7], labels = vectors[8], (np.arange(300) % 2).tolist()
    odd = [(900, None, [1.0] * 16), (901, 1, None), (902, 1, [0.0] * 16), (903, 1, [float("nan")] * 16), (904, 1, [None, 1.0]), (905, 1, [])]
    rows = [(i, labels[i], v) for i, v in enumerate(vectors.tolist())]
    found = link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(300, dtype=bool)
    links = {r.vec_id: r.n_links for r in found}
    assert len(found) == 306 and all(links[i] == 0 for i in range(900, 906))
    assert sum(links[i] for i in range(300)) >= 0.99 * near.sum() and all(links[i] <= near[i].sum() for i in range(300))


EMPTY = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def test_every_job_takes_empty_tables(spark, tmp_path):
    for name, schema in EMPTY.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = (
        queries.packed_sequences, queries.token_files, queries.fingerprint_components, queries.embedding_components,
        queries.documents_without_repeats, queries.document_toxicity, queries.document_languages, queries.page_texts,
        queries.benchmark_leaks, queries.document_shards,
    )
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * len(jobs)


def test_predictions_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and known[r.doc_id].lang]
    assert sum(r.lang_pred == known[r.doc_id].lang for r in rows) >= 0.97 * len(rows)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    bad, good = ([r.score for r in rows if toxic[r.doc_id] == k] for k in (1, 0))
    assert np.mean([b > g for b in bad for g in good]) > 0.85


def test_checksums_are_those_of_the_kept_words(spark, odd):
    rows = queries.documents_without_repeats(spark, odd).where("n_removed = 0").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    for r in rows[:50]:
        kept = b" ".join((texts[r.doc_id] or "").encode().split())
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    sizes = queries.document_shards(spark, odd).collect()
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in sizes if r.doc_id in texts)
