"""Exact top-k search by inner product with two cover trees.

The top level of both trees is shared by all tasks.  Every vector belongs to the
nearest of a bounded number of centres, and a cell has a radius that covers its
vectors.  Queries of one cell form groups.  A group first meets some vectors of its
own cell; this gives a k-th score that the final one cannot fall below.  Only
cells whose bound reaches the worst such score of the group are sent to it, the most
promising first.

Within a task both sides are indexed further: a node has a centre and a radius that
covers its vectors, and its children are spread as far apart as possible.  Two nodes
bound every product between their vectors.  A pair of nodes whose bound is below the
worst k-th score found so far in the query node is skipped; the others are split, and
leaves are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import read_table
from airgrid.session import cut_lineage

K = 20
SCALE = 64
QUERIES_PER_BLOCK = 512
ROWS_PER_BLOCK = 8192
LEAF = 256
CHILDREN = 8
#: Centres are sent to every task, so there are never more of them, however large the table.
MOST_CELLS = 1024


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def _node(vectors: np.ndarray, rows: np.ndarray) -> Node:
    centre = vectors[rows].mean(axis=0)
    far = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
    return Node(rows, centre, float(far.max()), float(np.sqrt((centre**2).sum())))


def _spread(vectors: np.ndarray) -> np.ndarray:
    """For each vector, the nearest of a few that are chosen one by one, each the farthest from those before."""
    nearest = np.zeros(len(vectors), np.int64)
    far = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for child in range(1, CHILDREN):
        distance = ((vectors - vectors[far.argmax()]) ** 2).sum(axis=1)
        nearest[distance < far] = child
        far = np.minimum(far, distance)
    return nearest


def cover_tree(vectors: np.ndarray) -> Node:
    """The tree over ``vectors``; only equal vectors make a leaf of more than ``LEAF`` rows."""
    root = _node(vectors, np.arange(len(vectors)))
    open_ = [root]
    while open_:
        node = open_.pop()
        if len(node.rows) > LEAF and node.radius:
            nearest = _spread(vectors[node.rows])
            parts = [node.rows[nearest == child] for child in np.unique(nearest)]
            if len(parts) > 1:
                node.children = [_node(vectors, part) for part in parts]
                open_ += node.children
    return root


def bound(mine: Node, theirs: Node) -> float:
    """No product between vectors of the two nodes is higher.

    Scores are whole numbers, so the half keeps a rounding error from skipping one.
    """
    return float(mine.centre @ theirs.centre) + mine.radius * theirs.norm + (
        mine.norm + mine.radius) * theirs.radius + 0.5


class Search:
    """The best ``k`` candidates of each query in a block, over all candidate blocks it meets."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int = K):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.tree = cover_tree(vectors)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        open_ = [(np.inf, self.tree, cover_tree(vectors))]
        while open_:
            most, mine, theirs = open_.pop()
            if most < self.scores[mine.rows, -1].min():
                continue
            if not mine.children and not theirs.children:
                self._multiply(mine.rows, np.sort(theirs.rows), ids, vectors)
                continue
            pairs = [(q, c) for q in mine.children or [mine] for c in theirs.children or [theirs]]
            open_ += sorted(((bound(q, c), q, c) for q, c in pairs), key=lambda x: x[0])

    def _multiply(self, mine: np.ndarray, theirs: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[mine] @ vectors[theirs].T
        scores[self.ids[mine][:, None] == ids[theirs][None, :]] = -np.inf
        better = np.flatnonzero((scores >= self.scores[mine, -1:]).any(axis=1))
        for row in better:
            new = np.flatnonzero(scores[row] >= self.scores[mine[row], -1])
            if len(new) > self.k:  # those at the k-th score come by id, as columns are in that order
                kth = np.partition(scores[row][new], -self.k)[-self.k]
                above, level = new[scores[row][new] > kth], new[scores[row][new] == kth]
                new = np.concatenate([above, level[:self.k]])
            every = np.concatenate([self.scores[mine[row]], scores[row][new]])
            names = np.concatenate([self.found[mine[row]], ids[theirs[new]]])
            best = np.lexsort((names, -every))[:self.k]
            self.scores[mine[row]], self.found[mine[row]] = every[best], names[best]

    def rows(self) -> pa.RecordBatch:
        """``query_id, rank, vec_id, score`` of all that was found."""
        at, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[at]), pa.array((place + 1).astype(np.int32)), pa.array(self.found[at, place]),
             pa.array(self.scores[at, place].astype(np.int64))], ["query_id", "rank", "vec_id", "score"])


def _matrix(rows: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors padded to ``width``."""
    ids, lists = rows.field("vec_id").to_numpy(), rows.field("v")
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return ids, out


def _with_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vectors`` with the number of the nearest centre (``cell``) and the distance to it (``far``)."""
    half = (centres**2).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = _matrix(batch.to_struct_array(), centres.shape[1])
            cell = (half - rows @ centres.T).argmin(axis=1)
            far = np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)], ["vec_id", "v", "cell", "far"])

    return vectors.mapInArrow(run, "vec_id long, v array<long>, cell int, far double")


def _blocks(vectors: DataFrame, per_block: int) -> DataFrame:
    """``cell``, ``block`` and ``rows``: random parts of each cell of about ``per_block`` rows."""
    sizes = vectors.groupBy("cell").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("vec_id"), F.floor(F.col("n") / per_block) + 1)
    return vectors.join(F.broadcast(sizes), "cell").groupBy("cell", block.alias("block")).agg(
        F.collect_list(F.struct("vec_id", "v")).alias("rows"))


def cells_to_search(groups: DataFrame, blocks: DataFrame, cells: list[Node], width: int, k: int) -> DataFrame:
    """``cell, block, other, bound``: the cells that can hold a best match of a query in each group."""
    first = blocks.where("block = 0").select("cell", F.col("rows").alias("near"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                search = Search(*_matrix(batch.column("rows")[at].values, width), k)
                if batch.column("near")[at].is_valid:
                    search.meet(*_matrix(batch.column("near")[at].values, width))
                bounds = np.array([bound(search.tree, cell) if cell.rows.size else -np.inf for cell in cells])
                reached = np.flatnonzero((bounds >= search.scores[:, -1].min()) & (bounds > -np.inf))
                own = [pa.repeat(batch.column(c)[at], len(reached)) for c in ("cell", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(reached.astype(np.int32)), pa.array(bounds[reached])],
                    ["cell", "block", "other", "bound"])

    return groups.join(first, "cell", "left").mapInArrow(run, "cell int, block long, other int, bound double")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` highest inner products of each query with ``vectors``, ties to smaller ids.

    Both have ``vec_id`` and ``embedding``; a component x counts as ``floor(64 * x)``.  Rows
    with the query's own id are no candidates; with fewer than ``k`` others, all are returned.
    Vectors that are null, empty or hold null or non-finite components take no part, nor do
    rows without an id.  Shorter vectors count as padded with zeros.  Sums must stay below
    2^53.  An empty table gives an empty result; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    usable = lambda df: df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", whole.alias("v"))
    data, asked = usable(vectors), usable(queries)
    (n, longest), (n_asked, longest_asked) = [
        df.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first() for df in (data, asked)]
    width = max(longest, longest_asked)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(min(MOST_CELLS, n // ROWS_PER_BLOCK + 1)).collect()
    centres = np.array([r["v"] + [0] * (width - len(r["v"])) for r in sample] or [[0] * width], float)
    data, asked = cut_lineage(_with_cells(data, centres)), cut_lineage(_with_cells(asked, centres))
    cells = [Node(np.empty(0), c, 0.0, float(np.sqrt((c**2).sum()))) for c in centres]
    for r in data.groupBy("cell").agg(F.max("far").alias("far")).collect():  # at most MOST_CELLS rows
        cells[r["cell"]].rows, cells[r["cell"]].radius = np.zeros(1), r["far"]

    groups, blocks = _blocks(asked, QUERIES_PER_BLOCK), cut_lineage(_blocks(data, ROWS_PER_BLOCK))
    groups = cut_lineage(groups)
    reached = cells_to_search(groups, blocks, cells, width, k)
    met = reached.join(blocks.select(F.col("cell").alias("other"), "rows"), "other").select(
        "cell", "block", "bound", "rows")
    own = groups.select("cell", "block", F.lit(float("inf")).alias("bound"), "rows")
    dealt = own.union(met).repartition(n_asked // QUERIES_PER_BLOCK + 1, "cell", "block").sortWithinPartitions(
        "cell", "block", F.desc("bound"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            for most, rows in zip(batch.column("bound").to_pylist(), batch.column("rows"), strict=True):
                if most == np.inf:
                    if search:
                        yield search.rows()
                    search = Search(*_matrix(rows.values, width), k)
                else:
                    search.meet(*_matrix(rows.values, width))
        if search:
            yield search.rows()

    return dealt.mapInArrow(run, "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every twentieth stored embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
