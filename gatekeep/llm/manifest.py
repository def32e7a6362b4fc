"""A Merkle manifest of a dataset: one digest for all documents, and proofs for single ones.

Every document is a leaf.  The leaves of a source, in order of ``doc_id``, are
hashed in runs of sixteen, the digests again, up to one digest for each source;
the sources' digests, in order of their names, lead to the root likewise.

A parent keeps a copy of its SHA-256 state before each child.  To see what the
root would be with another child, the state at that child's place takes the
replacement and the children to its right; those to its left are not read again.

Nodes are handled in blocks of neighbours, some levels of the tree each, so that no
task holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.session import scratch_path

FANOUT = 16
DIGEST = 64  # characters of a digest in hex
PROOF_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"
_PATH = "array<struct<slot: int, children: string>>"
_PATHS = pa.schema([
    ("tree", pa.string()), ("position", pa.int64()), ("subroot", pa.string()),
    ("path", pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.string())]))), ("root", pa.string()),
])


class Parent:
    """The node above up to sixteen others."""

    def __init__(self, children: bytes):
        self.children, self.states, state = children, [], sha256()
        for at in range(0, len(children), DIGEST):
            self.states.append(state.copy())
            state.update(children[at : at + DIGEST])
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """The digests of all children but one."""
        return self.children[: slot * DIGEST] + self.children[(slot + 1) * DIGEST :]

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest if ``child`` were in the place ``slot``."""
        state = self.states[slot].copy()
        state.update(child + self.children[(slot + 1) * DIGEST :])
        return state.hexdigest().encode()


def parents_of(nodes: bytes, size: int, height: int) -> list[list[Parent]]:
    """The levels above a block of nodes, lowest first, in a tree with ``size`` nodes on the block's level.

    They are ``height`` levels, or as many as it takes to one node where the tree has no other block.
    """
    levels: list[list[Parent]] = []
    while len(levels) < height if size > FANOUT**height else len(nodes) > DIGEST:
        levels.append([Parent(nodes[at : at + FANOUT * DIGEST]) for at in range(0, len(nodes), FANOUT * DIGEST)])
        nodes = b"".join(parent.digest for parent in levels[-1])
    return levels


def _up(levels: list[list[Parent]], place: int) -> Iterator[tuple[int, Parent]]:
    """The parents of a block's node, lowest first, each with the place it has among their children."""
    for level in levels:
        place, slot = divmod(place, FANOUT)
        yield slot, level[place]


def leaf_sql(text: str = "text") -> str:
    """SQL of a document's digest: each column as its length in bytes, a colon and its value, or ``-`` if null."""
    columns = "cast(doc_id as string)", "source", "lang", "cast(n_chars as string)", text
    return f"sha2(concat({', '.join(f'''coalesce(concat(octet_length({c}), ':', {c}), '-')''' for c in columns)}), 256)"


def _lined_up(nodes: DataFrame, tree: str, order: str, folder: str) -> DataFrame:
    """``nodes`` with their tree, their place in it (``position``) and its ``size``.

    Nodes are sorted into ranges, which are written once; how many nodes of a
    tree lie in the ranges before gives where its part of a range begins.
    """
    spark = nodes.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes.selectExpr("*", f"{tree} tree", "monotonically_increasing_id() row").write.parquet(f"{folder}/nodes")
    keys = ["tree", *order.split(", "), "row"]  # with the row's number, equal nodes can lie in several ranges
    spread = spark.read.parquet(f"{folder}/nodes").repartitionByRange(n, *keys)
    spread.selectExpr("*", "spark_partition_id() part").write.parquet(f"{folder}/ranges")
    return spark.sql(
        f"""
        with starts as (
            select tree, part, sum(n) over (partition by tree order by part) - n before, sum(n) over (partition by tree) size
            from (select tree, part, count(*) n from {{rows}} group by tree, part))
        select r.*, s.size, s.before + row_number() over (partition by r.tree, r.part order by {order}, row) - 1 position
        from {{rows}} r join starts s on r.tree <=> s.tree and r.part = s.part""",
        rows=spark.read.parquet(f"{folder}/ranges"),
    )


def _climb(nodes: DataFrame, payload: str, folder: str, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all stages above these nodes, and the one digest that each tree ends in."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = batch.column("size").to_pylist(), []
            for nodes, size in zip(_rows(batch.column("nodes")), sizes):
                levels = parents_of(nodes, size, height)
                digests.append((levels[-1][0].digest if levels else nodes).decode())
            above = pa.array([-(-size // FANOUT**height) for size in sizes], pa.int64())
            columns = [batch.column("tree"), batch.column("block"), above, pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "position", "size", "digest"])

    spark, stages = nodes.sparkSession, []
    while True:
        path = f"{folder}/stage-{len(stages)}"
        nodes.groupBy("tree", "size", F.expr(f"position div {FANOUT**height} block")).agg(
            F.expr(f"sort_array(collect_list(struct(position, digest{payload}))) nodes")
        ).write.parquet(path)
        stages.append(spark.read.parquet(path))
        nodes, payload = stages[-1].mapInArrow(reduce, "tree string, position long, size long, digest string"), ""
        if (stages[-1].selectExpr("max(size)").first()[0] or 0) <= FANOUT**height:
            return stages, nodes


def _rows(nodes: pa.ListArray) -> Iterator[bytes]:
    """The digests of each block in a row."""
    for block in nodes:
        yield "".join(block.values.field("digest").to_pylist()).encode()


def _below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The blocks with the path from each to the root."""
    return blocks.sparkSession.sql(
        """select b.*, a.path, a.subroot, a.root from {blocks} b join {above} a
        on b.tree <=> a.tree and b.block = a.position""",
        blocks=blocks,
        above=above,
    )


def _paths(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from every node of some blocks to the root."""
    for batch in batches:
        for block, row in zip(batch.to_pylist(), _rows(batch.column("nodes"))):
            levels, out = parents_of(row, block["size"], height), []
            for i, node in enumerate(block["nodes"]):
                own = [{"slot": slot, "children": parent.children.decode()} for slot, parent in _up(levels, i)]
                place = {"tree": block["tree"], "position": node["position"], "subroot": block["subroot"]}
                if "source" in node:  # a source's own digest, in the tree over all sources
                    place = {"tree": node["source"], "position": 0, "subroot": node["digest"]}
                out.append(place | {"path": own + block["path"], "root": block["root"]})
            yield pa.RecordBatch.from_pylist(out, _PATHS)


def _proofs(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of every leaf of some blocks, and the root that its copy leads to."""
    for batch in batches:
        for block, row in zip(batch.to_pylist(), _rows(batch.column("nodes"))):
            levels, out = parents_of(row, block["size"], height), []
            above = [(step["slot"], Parent(step["children"].encode())) for step in block["path"]]
            for i, leaf in enumerate(block["nodes"]):
                steps = [*_up(levels, i), *above]
                folded = leaf["copy"].encode()
                for slot, parent in steps:
                    folded = parent.fold(slot, folded)
                proof = b"".join(parent.siblings(slot) for slot, parent in steps)
                out.append((leaf["doc_id"], leaf["digest"], block["subroot"], block["root"], proof, folded))
            for at in range(0, len(out), 512):
                columns = [pa.array(c, k) for c, k in zip(zip(*out[at : at + 512]), [pa.int64(), *[pa.string()] * 5])]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PROOF_SCHEMA.split(", ")])


def prove_documents(docs: DataFrame, copy: str = "text", height: int = 3) -> DataFrame:
    """The proof of every row of ``docs`` (doc_id, source, lang, n_chars, text), and a check of its copy.

    ``leaf`` is the document's digest, ``subroot`` that of its source and ``root``
    that of all; ``proof`` has the digests that lead from leaf to root, level by
    level and left to right.  ``folded_root`` is where they lead from the copy,
    the same row with the text that the SQL ``copy`` gives: it is ``root`` only
    if the copy is true.  ``height`` is how many levels of the tree a task builds at
    once: it then holds 16 to that power of leaves.

    Nulls differ from empty texts; rows without a source are a source of their
    own, before the others; rows without a ``doc_id`` come first in theirs, and
    rows that repeat one are leaves of their own, in any order.  Other columns
    play no part.  No rows have no root and give no proofs.
    """
    folder = scratch_path(docs.sparkSession, "manifest")
    leaves = docs.selectExpr("cast(doc_id as long) doc_id", "source", f"{leaf_sql()} digest", f"{leaf_sql(copy)} copy")
    leaves = _lined_up(leaves, "source", "doc_id, digest", f"{folder}/documents")
    stages, subroots = _climb(leaves, ", doc_id, copy", f"{folder}/documents", height)
    sources = _lined_up(subroots.selectExpr("tree source", "digest"), "cast(null as string)", "source", f"{folder}/sources")
    tops, roots = _climb(sources, ", source", f"{folder}/sources", height)
    path = roots.selectExpr("tree", "position", f"cast(array() as {_PATH}) path", "cast(null as string) subroot", "digest root")
    for blocks in [*reversed(tops), *reversed(stages[1:])]:
        path = _below(blocks, path).mapInArrow(partial(_paths, height), f"tree string, position long, subroot string, path {_PATH}, root string")
    return _below(stages[0], path).mapInArrow(partial(_proofs, height), PROOF_SCHEMA)
