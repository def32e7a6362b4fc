"""The corpus pipeline on small tables, with documents that each stage must act on."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from gatekeep.llm.tokens import TextEncoder, tokenizer_file

# All texts are made up for the test; "grobnik" and its like stand for insults.
INSULTS = ("grobnik", "snarfling", "wretchel", "mukhead")
PASSAGE = " ".join(f"notice{i}" for i in range(60))
QUESTION = "If a baker packs 12 boxes with 8 rolls in each of them then how many rolls are packed on that morning"


def sentence(rng, n=60):
    return " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    clean = {i: sentence(rng) for i in range(200)}
    toxic = {i: " ".join(w for x in sentence(rng).split() for w in (x, rng.choice(INSULTS))) for i in range(200, 300)}
    planted = {
        1000: clean[0],
        1001: clean[1] + " ",
        1002: f"{sentence(rng)} {PASSAGE} {sentence(rng)}",
        1003: f"{sentence(rng)} {PASSAGE} {sentence(rng)}",
        1004: f"{sentence(rng)}. {QUESTION.replace('12', '30').replace('8', '5')} {sentence(rng)}",
        1005: " ".join(sentence(rng, 1000) for _ in range(30)),
        1006: None,
        1007: "",
    }
    rows = [(i, text, None if i % 7 else "web", 1, "x", 0) for i, text in (clean | toxic | planted).items()]
    folder = tmp_path_factory.mktemp("tables")
    columns = "doc_id long, text string, source string, component_id long, _chunk string, item_id int"
    docs = spark.createDataFrame([*rows, (None, clean[2], "web", 1, "x", 0)], columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 200)) for i in range(300)] + [(5000, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_acts_on_its_documents(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean, others = set(range(200)), {1002, 1003, 1005, 1006}
    assert clean | others <= set(kept["toxicity"]) and not set(range(200, 300)) & set(kept["toxicity"])
    assert set(kept["near duplicates"]) == clean | others | {1004, None}  # 1007 has no words either, as 1006
    repeats = kept["repeated passages"]
    assert set(repeats) == set(kept["near duplicates"])
    assert PASSAGE in repeats[1002] and "notice" not in repeats[1003]
    assert set(kept["benchmark leaks"]) == set(repeats) - {1004}


def test_all_tokens_of_what_stays_are_packed(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    parts = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        parts[r.doc_id] += r.ids
    ids, _ = TextEncoder(tokenizer_file()).encode([sentence(random.Random(3)).encode()])
    assert parts[0] == ids.astype("<u4").tobytes() + (2).to_bytes(4, "little")
    assert 1004 not in parts and 1000 not in parts and 250 not in parts and parts[1006] == (2).to_bytes(4, "little")
