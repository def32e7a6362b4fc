"""Ready jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from gatekeep.llm.alignment import align_documents
from gatekeep.llm.embeddings import link_embeddings
from gatekeep.llm.fingerprints import near_duplicates
from gatekeep.llm.language_model import score_documents
from gatekeep.llm.languages import learn_languages, predict_languages
from gatekeep.llm.leaks import find_leaks
from gatekeep.llm.manifest import prove_documents
from gatekeep.llm.packing import pack_documents
from gatekeep.llm.pages import extract_pages
from gatekeep.llm.repeats import remove_repeats
from gatekeep.llm.shards import shard_by_bytes
from gatekeep.llm.token_files import read_documents, write_token_files
from gatekeep.llm.tokens import tokenizer_file
from gatekeep.llm.toxicity import learn_toxicity, toxicity
from gatekeep.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> str:
    """SQL that is true for the documents kept from training; a missing id counts as learnable."""
    return f"coalesce(crc32(cast(doc_id as string)) % {parts} = {part}, false)"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=2)
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each document's ids."""
    folder = scratch_path(spark, "token-files")
    docs = _table(spark, tables_dir, "documents")
    manifest = write_token_files(docs, folder, tokenizer_file(), end_id=1).collect()  # one row per file
    return read_documents(spark, manifest).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) ids_crc32")


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component that near fingerprints put it in."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, radius=2).selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0')) fingerprint", "component_id"
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links to near-equal ones of its label, and whether it is the one kept of them."""
    linked = link_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.98)
    return linked.selectExpr("*", "vec_id = component_id kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document earlier documents repeat, and a checksum of the words that stay."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=13).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        r"sha2(trim(regexp_replace(coalesce(text, ''), '[ \\t-\\r]+', ' ')), 256) kept_sha256",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    models = learn_languages(docs.where(f"not {_held_out(4, 2)}"))
    return predict_languages(docs, models).selectExpr(
        "doc_id", f"{_held_out(4, 2)} held_out", "lang_pred", "score", "languages"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    parts = learn_toxicity(docs, _table(spark, tables_dir, "labels").where(f"not {_held_out(5, 0)}"))
    scored = docs.select("doc_id", toxicity("text", parts).alias("score"))
    return scored.selectExpr("doc_id", f"{_held_out(5, 0)} held_out", "score", "int(score >= 0.5) predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    return extract_pages(_table(spark, tables_dir, "pages")).selectExpr("*", "cast(length(text) as long) n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, also with other numbers, names or units."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return shard_by_bytes(_table(spark, tables_dir, "documents"), 16).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' law", "shard", "slot", "cast(null as int) grown_shard"
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's Merkle proof, and whether a copy leads to the root; a fifth of the copies have lost their capitals."""
    lowered = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    copy = f"if(crc32(cast(doc_id as string)) % 5 = 0, {lowered}, text)"
    return prove_documents(_table(spark, tables_dir, "documents"), copy).selectExpr(
        "doc_id", "leaf", "subroot", "root", "sha2(proof, 256) proof_sha256", "folded_root", "folded_root = root verified"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_documents(_table(spark, tables_dir, "documents"), *files).withColumnRenamed("groups", "groups_sha256")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a language model learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    return score_documents(docs, f"not {_held_out(5, 1)}").selectExpr(
        "doc_id", f"{_held_out(5, 1)} held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
