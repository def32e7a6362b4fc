"""Near-duplicate embeddings by an inverted multi-index."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatekeep.llm.components import connected_components, merge_labels
from gatekeep.session import scratch_path

#: Vectors of either side that one comparison holds, about.
BLOCK = 512
#: Distinct vectors that a cell of the product grid should hold, about.
PER_CELL = 256
MAX_CODEWORDS = 1024

VALID = (
    "label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x)"
    " and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
)


def train_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` centroids of the points at most (k-means from spread-out starts)."""
    centres = points[:1]
    nearest = ((points - centres[0]) ** 2).sum(1)
    while len(centres) < size and nearest.max() > 1e-12:
        centres = np.vstack((centres, points[nearest.argmax()]))
        nearest = np.minimum(nearest, ((points - centres[-1]) ** 2).sum(1))
    for _ in range(rounds):
        owner = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        n = np.bincount(owner, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def margins(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """How far each point is from where each codeword's region begins (0 in its own)."""
    to = squared_distances(points, codebook)
    own = to.argmin(1)
    apart = np.sqrt(squared_distances(codebook, codebook))[own]
    return (to - to.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-12)


def nearest_cells(first: list[float], second: list[float], reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in two ascending lists by ascending sum, up to ``reach`` (the multi-sequence algorithm)."""
    heap = [(first[0] + second[0], 0, 0)] if first and second else []
    while heap and heap[0][0] <= reach:
        _, i, j = heapq.heappop(heap)
        yield i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))


def visited_cells(unit: np.ndarray, codebooks: list[np.ndarray], radius: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Which cells of the product grid to search for which unit vector: the vectors' places and the cells.

    Both halves' codewords are taken in order of their margins, the sums of
    squares ascending, by a multi-sequence traversal.  It goes on until
    the cells left out hold a neighbour at ``radius`` in a random direction
    with a probability below 1 - ``recall``.
    """
    spread = radius / math.sqrt(unit.shape[1])
    n_cells = len(codebooks[0]) * len(codebooks[1])
    reach = 2 * spread**2 * math.log(max(n_cells / (4 * (1 - recall)), 1))
    sides = []
    for half, codebook in zip(np.hsplit(unit, 2), codebooks):
        margin = margins(half, codebook) ** 2
        row, code = np.nonzero(margin <= reach)
        order = np.lexsort((margin[row, code], row))
        cuts = np.searchsorted(row, np.arange(len(unit) + 1)).tolist()
        sides.append((margin[row, code][order].tolist(), code[order].tolist(), cuts))
    (near, code, cuts), (near_2, code_2, cuts_2) = sides
    visitor, visited = [], []
    for k in range(len(unit)):
        a, b = cuts[k], cuts_2[k]
        for i, j in nearest_cells(near[a : cuts[k + 1]], near_2[b : cuts_2[k + 1]], reach):
            visitor.append(k)
            visited.append(code[a + i] * len(codebooks[1]) + code_2[b + j])
    return np.array(visitor, np.int64), np.array(visited, np.int64)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as rows of unit length; an odd length gets a zero at the end."""
    width = len(lists.flatten()) // len(lists)
    out = np.zeros((len(lists), width + width % 2))
    out[:, :width] = lists.flatten().to_numpy().reshape(-1, width)
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def fit_codebooks(distinct: DataFrame, sample: int) -> dict[int, list[np.ndarray]]:
    """Codebooks of both halves for each length of ``embedding`` that has more vectors than one cell should hold."""
    found = {}
    for length, n in distinct.groupBy("length").count().where(f"count > {PER_CELL}").collect():
        some = distinct.where(f"length = {length}").orderBy("h").limit(sample).select("embedding").toPandas()["embedding"]
        size = min(MAX_CODEWORDS, math.ceil(math.sqrt(n / PER_CELL)) + 1)
        found[length] = [train_codebook(x, size) for x in np.hsplit(_matrix(pa.array(some, pa.list_(pa.float64()))), 2)]
    return found


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.999, sample: int = 4096) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors`` (vec_id, label, embedding).

    Two rows link when their labels are equal and not null and their cosine is
    ``threshold`` or more.  ``n_links`` counts a row's links, ``component_id``
    is the smallest ``vec_id`` that links reach.  An embedding that is null,
    zero, or holds a null or a number that is not finite links with nothing,
    nor do embeddings of different lengths link.

    Equal embeddings are compared once and counted as often as they occur.
    The codebooks are fitted on at most ``sample`` embeddings of each length; all are indexed.
    Crowded cells are compared in blocks of about :data:`BLOCK` by as many.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "embeddings")
    kind = vectors.schema["label"].dataType.simpleString()
    rows = vectors.selectExpr(
        "cast(vec_id as long) vec_id", "label", "cast(embedding as array<double>) embedding"
    ).selectExpr("*", f"{VALID} valid", "xxhash64(label, embedding) h", "xxhash64(embedding, label, 7) g")
    rows.where("valid").createOrReplaceTempView("valid_embeddings")
    spark.sql(
        "select h, g, min(vec_id) first, count(*) copies, any_value(label) label, any_value(embedding) embedding,"
        " size(any_value(embedding)) length"
        " from valid_embeddings group by h, g"
    ).selectExpr("monotonically_increasing_id() node", "*").write.parquet(f"{folder}/distinct")
    spark.catalog.dropTempView("valid_embeddings")
    distinct = spark.read.parquet(f"{folder}/distinct")
    codebooks_of = fit_codebooks(distinct, sample)
    radius = math.sqrt(2 - 2 * threshold)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                alike = whole.take(pa.array(np.flatnonzero(lengths == length)))
                codebooks = codebooks_of.get(length, [np.zeros((1, (length + 1) // 2))] * 2)
                for batch in (alike.slice(i, 1024) for i in range(0, len(alike), 1024)):
                    unit = _matrix(batch.column("embedding"))
                    own = [squared_distances(x, c).argmin(1) for x, c in zip(np.hsplit(unit, 2), codebooks)]
                    visitor, visited = visited_cells(unit, codebooks, radius, recall)
                    row = np.concatenate((np.arange(len(unit)), visitor))
                    cell = np.concatenate((own[0] * len(codebooks[1]) + own[1], visited))
                    out = batch.take(pa.array(row))
                    yield out.append_column("cell", pa.array(cell, pa.int32())).append_column(
                        "visits", pa.array(np.arange(len(row)) >= len(unit))
                    )

    fields = f"node long, copies long, label {kind}, length int, embedding array<double>"
    distinct.selectExpr("node", "copies", "label", "length", "embedding").mapInArrow(
        index, f"{fields}, cell int, visits boolean"
    ).createOrReplaceTempView("indexed_embeddings")
    blocks = spark.sql(f"""
        with parts as (
            select label, length, cell, ceil(count_if(visits) / {BLOCK}) visiting, ceil(count_if(not visits) / {BLOCK}) living
            from indexed_embeddings group by label, length, cell having count_if(not visits) > 0 and count(*) > 2),
        dealt as (
            select label, length, cell, struct(node, copies, visits, embedding) member,
                pmod(xxhash64(node), if(visits, visiting, living)) own, visits,
                explode(sequence(0L, if(visits, living, visiting) - 1)) other
            from indexed_embeddings join parts using (label, length, cell))
        select collect_list(member) members from dealt
        group by label, length, cell, if(visits, own, other), if(visits, other, own)""")
    spark.catalog.dropTempView("indexed_embeddings")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], []]
            for i in range(len(batch)):
                members = batch.column("members").slice(i, 1).flatten()
                node, copies, visits, embedding = members.flatten()
                node, copies = node.to_numpy(), copies.to_numpy()
                unit = _matrix(embedding)
                visits = visits.to_numpy(zero_copy_only=False)
                visitors, homes = np.flatnonzero(visits), np.flatnonzero(~visits)
                near = unit[visitors] @ unit[homes].T >= threshold
                near &= node[visitors][:, None] != node[homes]
                names, place = np.unique(node, return_inverse=True)
                a, b = np.nonzero(near)
                labels = merge_labels(np.arange(len(names)), place[visitors[a]], place[homes[b]])
                some = near.any(1)
                found[0].append(node[visitors[some]])
                found[1].append((near @ copies[homes])[some])
                found[2].append(names[labels[place[visitors[some]]]])
                others = np.setdiff1d(homes[b], visitors[some]) if len(b) else homes[:0]
                found[0].append(node[others])  # linked here, their links are counted where they visit
                found[1].append(np.zeros(len(others), np.int64))
                found[2].append(names[labels[place[others]]])
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in found]
            yield pa.RecordBatch.from_arrays(columns, ["a", "links", "b"])

    blocks.mapInArrow(compare, "a long, links long, b long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("a").agg({"links": "sum"}).toDF("node", "links")
    rooted = distinct.select("h", "g", "node", "first", "copies").join(
        connected_components(links.select("a", "b").where("a <> b")), "node", "left"
    )
    rooted = rooted.join(counts, "node", "left").selectExpr(
        "h", "g", "first", "coalesce(links, 0) + copies - 1 n_links", "coalesce(root, node) root"
    )
    lowest = rooted.groupBy("root").agg({"first": "min"}).toDF("root", "component_id")
    linked = rows.where("valid").join(rooted.join(lowest, "root"), ["h", "g"])
    alone = rows.where("not valid").selectExpr("vec_id", "0L n_links", "vec_id component_id")
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone)
