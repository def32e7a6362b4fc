"""Token files: Arrow files of equal-length sequences that open by memory map.

A file holds record batches of ``ROWS`` rows (the last may have fewer):

* ``ids``: fixed-size list of a sequence's token ids, 16 bits wide where the
  vocabulary allows, else 32;
* ``mask``: fixed-size list of booleans, false on the padding after a file's
  last token;
* ``documents``: list of (doc_id, n_tokens) of the documents that end in the row.

Any sequence of a mapped file is a view on its bytes: row ``i`` is row
``i % ROWS`` of batch ``i // ROWS``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gatekeep.llm.batches import text_blocks
from gatekeep.llm.tokens import shared_encoder

ROWS = 256
MANIFEST_SCHEMA = "part int, path string, n_tokens long, n_documents long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))


def file_schema(length: int, width: int) -> pa.Schema:
    """The schema of a token file with sequences of ``length`` ids of ``width`` bits."""
    ids = pa.uint16() if width == 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", _DOCUMENTS)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; one row per file, in order of ``part``.

    ``folder`` must be one that all executors share.  A task writes under a
    name of its own and renames the file when it is whole, so a repeated task
    leaves the same file.  A null text is a document of the end id alone; rows
    without a ``doc_id`` come first; rows that repeat one follow each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = shared_encoder(tokenizer)
        width = 16 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 32
        schema = file_schema(length, width)
        store, root = fs.FileSystem.from_uri(folder)
        path, own = f"{root}/tokens-{part:06d}.arrow", f"{root}/.{uuid.uuid4().hex}"
        held, marks, n_held, before, n_documents = [], [], 0, 0, 0

        def put(writer: pa.ipc.RecordBatchFileWriter, last: bool) -> None:
            nonlocal held, marks, n_held, before
            ids = np.concatenate(held) if held else np.zeros(0, np.uint32)
            full = ROWS * length
            upto = len(ids) if last else len(ids) // full * full
            for at in range(0, upto, full):
                some = ids[at : min(at + full, upto)]
                n_rows = -(-len(some) // length)
                row_ids = np.zeros(n_rows * length, f"<u{width // 8}")
                row_ids[: len(some)] = some
                end = before + at + n_rows * length
                here = [m for m in marks if m[0] <= end]
                marks = marks[len(here) :]
                row_of = np.array([(m[0] - before - at - 1) // length for m in here], np.int64)
                documents = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row_of, np.arange(n_rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array([m[k] for m in here], pa.int64()) for k in (1, 2)], ["doc_id", "n_tokens"]
                    ),
                )
                columns = [
                    pa.FixedSizeListArray.from_arrays(pa.array(row_ids), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(row_ids)) < len(some)), length),
                    documents,
                ]
                writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))
            before += upto
            held, n_held = [ids[upto:]], len(ids) - upto

        store.create_dir(root, recursive=True)
        with store.open_output_stream(own) as sink, pa.ipc.new_file(sink, schema) as writer:
            for batch, texts in text_blocks(batches):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = before + n_held + np.cumsum(sizes + 1)
                marks += zip(ends.tolist(), batch.column("doc_id").to_pylist(), (sizes + 1).tolist())
                held.append(ids)
                n_held += len(ids)
                n_documents += len(texts)
                put(writer, last=False)
            n_tokens = before + n_held
            put(writer, last=True)
        store.move(own, path)
        uri = posixpath.join(folder, posixpath.basename(path))
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [uri], "n_tokens": [n_tokens], "n_documents": [n_documents]}
        )

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.selectExpr("cast(doc_id as long) doc_id", "text")
        .repartitionByRange(n, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, MANIFEST_SCHEMA)
    )


def read_documents(spark: SparkSession, manifest: list) -> DataFrame:
    """Every document of the files that ``manifest`` lists (its rows, one per file), read back from them.

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    files, start = [], 0
    for file in sorted(manifest, key=lambda f: f.part):
        files.append((file.path, start))
        start += file.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, at in (row.values() for batch in batches for row in batch.to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            local = isinstance(store, fs.LocalFileSystem)
            with pa.memory_map(name) if local else store.open_input_file(name) as source:
                reader, held = pa.ipc.open_file(source), np.zeros(0, "<u4")
                for i in range(reader.num_record_batches):
                    batch = reader.get_batch(i)
                    ids = batch.column("ids").flatten().to_numpy()
                    mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
                    held = np.concatenate((held, ids[mask].astype("<u4")))
                    documents = batch.column("documents").flatten()
                    sizes = documents.field("n_tokens").to_numpy()
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [
                            documents.field("doc_id"),
                            pa.array(at + ends - sizes),
                            pa.array(sizes),
                            pa.array([held[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    if len(ends):
                        held, at = held[ends[-1] :], at + int(ends[-1])

    table = spark.createDataFrame(files, "path string, start long")
    return table.repartition(max(1, len(files))).mapInArrow(read, DOCUMENT_SCHEMA)
