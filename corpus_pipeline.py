"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns packed pieces.  Between stages the
documents are written as Parquet to the shared scratch folder, so a lost
executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatekeep.llm.fingerprints import near_duplicates
from gatekeep.llm.leaks import without_leaks
from gatekeep.llm.packing import pack_documents
from gatekeep.llm.repeats import remove_repeats
from gatekeep.llm.tokens import tokenizer_file
from gatekeep.llm.toxicity import learn_toxicity, toxicity
from gatekeep.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, finds more likely clean than toxic."""
    parts = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity("text", parts) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    others = near_duplicates(docs, words=3, radius=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 13 words and more that an earlier document has."""
    kept = remove_repeats(docs, length=13).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.selectExpr(*(f"length(text) + 0L {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
