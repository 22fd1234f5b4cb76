"""Nearest neighbours by stable random projections and kd-trees.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance. A Gaussian projection to a few dimensions
multiplies squared distances by a chi-square variable; a kd-tree over the projections
yields leaves in order of projected distance. Their vectors are verified with the
original components, until the chi-square test says that a vector still unseen is
nearer than the worst neighbour found only with a small probability.

The work is dealt out by the same test. A bounded sample of the vectors splits the
projected space into cells, and each vector goes to one block of its cell. The sample
also gives every query neighbours to start with, so a query is sent only to cells that
may hold nearer ones. A task reads the vectors of a block, then its queries in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table

NEIGHBOURS = 20
#: Chance that a true neighbour has been seen when the search stops.
CONFIDENCE = 0.98
PROJECTED = 8
LEAF_ROWS = 64
#: Vectors that a task holds at a time, and queries compared with them at once.
VECTOR_BLOCK = 4_096
QUERY_ROWS = 256
#: Components in the sample that splits the space (16,384 vectors of 64), and the most cells made of it.
SAMPLE_VALUES = 1 << 20
MOST_CELLS = 1_024
SEED = 20
COUNTED = (pa.int32(), pa.int64(), pa.float64())


def chi_square_quantile(share: float, freedom: int = PROJECTED) -> float:
    """Value below which a chi-square variable with an even number of degrees stays with the given chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** n / math.factorial(n) for n in range(freedom // 2))
        low, high = (middle, high) if 1 - above < share else (low, middle)
    return high


def project(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Projections of vectors with one more component."""
    matrix = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, PROJECTED))
    return np.column_stack([vectors, extra]) @ matrix


def project_rows(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Projections of vectors made as long as the longest."""
    return project(vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)))


def project_queries(queries: np.ndarray) -> np.ndarray:
    """Projections of queries, which may be longer than any vector and have no component to add."""
    return project(queries, np.zeros(len(queries)))


def squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        place = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - place, place - high[:, axis]), 0) ** 2
    return total


def distinct_rows(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of the rows that are left when equal rows count once."""
    rows = np.ascontiguousarray(np.column_stack([ids.astype(np.int64).view(np.float64), vectors + 0.0]))
    return np.unique(rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), return_index=True)[1]


def worst_of_best(scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th largest score of each row, or minus infinity."""
    if scores.shape[1] < count:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -count, axis=1)[:, -count]


class ProjectionTree:
    """A kd-tree over the projections of equally long vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        self._longest = longest
        projected = project_rows(vectors, longest)
        leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            axis = np.ptp(projected[rows], axis=0).argmax()
            half = len(rows) // 2
            order = np.argpartition(projected[rows, axis], half)
            open_ += [rows[order[:half]], rows[order[half:]]]
        order = np.concatenate(leaves)
        self._ids, self._vectors = ids[order], vectors[order]
        self._bounds = np.cumsum([0, *map(len, leaves)])
        self._low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self._high = np.array([projected[rows].max(axis=0) for rows in leaves])

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, count: int, quantile: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of its ``count`` best vectors that reach ``least``.

        Leaves are verified in order of their projected distance, in steps that grow,
        and a query drops out when the stopping test holds. Its own row is left out.
        """
        lengths = (queries**2).sum(axis=1)
        slack = 1e-9 * (1 + lengths + self._longest**2)
        gaps = squared_gaps(project_queries(queries), self._low, self._high)
        order = np.argsort(gaps, axis=1, kind="stable")
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(order.shape[1])[None], axis=1)
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        worst, begin, end = least, 0, 4
        while begin < order.shape[1]:
            reach = quantile * np.maximum(lengths + self._longest**2 - 2 * worst, 0) + slack
            due = (place >= begin) & (place < end) & (gaps <= reach[:, None])
            if not due.any():
                break
            for leaf in np.flatnonzero(due.any(axis=0)):
                asking, rows = np.flatnonzero(due[:, leaf]), slice(self._bounds[leaf], self._bounds[leaf + 1])
                found = queries[asking] @ self._vectors[rows].T
                scores[asking, rows] = np.where(self._ids[rows] == query_ids[asking, None], -np.inf, found)
            worst = np.maximum(least, worst_of_best(scores, count))
            begin, end = end, 4 * end
        for query, row, limit in zip(queries, scores, worst - slack, strict=True):
            rows = np.flatnonzero((row >= limit) & (row > -np.inf))
            # Summed row by row, so that equal vectors get equal scores.
            exact = (self._vectors[rows] * query).sum(axis=1)
            best = np.lexsort((self._ids[rows], -exact))[:count]
            yield self._ids[rows][best], exact[best]


class Cells:
    """The projected space split into cells by a sample of the vectors, each cell with blocks for its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, total: int) -> None:
        self._ids, self._vectors, self._longest = ids, vectors, longest
        projected = project_rows(vectors, longest)
        most = max(1, len(ids) // min(MOST_CELLS, -(-total // VECTOR_BLOCK)))
        self._nodes: list[tuple[int, float, int, int]] = []
        low, high, blocks = [], [], []
        open_ = [(np.arange(len(ids)), np.full(PROJECTED, -np.inf), np.full(PROJECTED, np.inf), -1, 0)]
        while open_:
            rows, least, greatest, parent, side = open_.pop()
            spread = np.ptp(projected[rows], axis=0)
            axis = int(spread.argmax())
            here = len(self._nodes)
            if parent >= 0:
                node = list(self._nodes[parent])
                node[2 + side] = here
                self._nodes[parent] = tuple(node)
            if len(rows) <= 1.5 * most or spread[axis] == 0:
                self._nodes.append((-1, 0.0, len(low), 0))
                low.append(least)
                high.append(greatest)
                blocks.append(-(-len(rows) * total // (len(ids) * VECTOR_BLOCK)))
                continue
            values = projected[rows, axis]
            border = float(np.median(values))
            if border == values.min():
                border = float(values[values > border].min())
            self._nodes.append((axis, border, 0, 0))
            for side, part in enumerate((values < border, values >= border)):
                edges = least.copy(), greatest.copy()
                edges[1 - side][axis] = border
                open_.append((rows[part], *edges, here, side))
        self._low, self._high = np.array(low), np.array(high)
        self._blocks = np.array(blocks)
        self._first = np.cumsum(self._blocks) - self._blocks
        self.count = int(self._blocks.sum())

    def block_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The block of every vector. Equal rows share one."""
        points = project_rows(vectors, self._longest)
        axis, border, left, right = (np.array(column) for column in zip(*self._nodes, strict=True))
        node = np.zeros(len(ids), np.int64)
        while (open_ := axis[node] >= 0).any():
            at = node[open_]
            node[open_] = np.where(points[open_, axis[at]] < border[at], left[at], right[at])
        cell = left[node]
        salt = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return self._first[cell] + (salt % self._blocks[cell].astype(np.uint64)).astype(np.int64)

    def blocks_for(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query's place and a block to search, and the score that each query's neighbours reach."""
        known = np.where(self._ids == query_ids[:, None], -np.inf, queries @ self._vectors.T)
        lengths = (queries**2).sum(axis=1) + self._longest**2
        least = worst_of_best(known, count) - 1e-9 * (1 + lengths)
        reach = quantile * np.maximum(lengths - 2 * least, 0)
        query, cell = np.nonzero(squared_gaps(project_queries(queries), self._low, self._high) <= reach[:, None])
        copies = self._blocks[cell]
        inner = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(query, copies), np.repeat(self._first[cell], copies) + inner, least


def measures(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """How many components each vector has, and its Euclidean length: zero if any component is null or not finite."""
    counts = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(vectors.flatten(), math.nan).to_numpy(zero_copy_only=False)
    sums = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=values**2, minlength=len(counts))
    return counts, np.sqrt(np.where(np.isfinite(sums), sums, 0))


def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each number of components in a batch: usable vectors, and the length of the longest."""
    for batch in batches:
        counts, lengths = measures(batch.column(1))
        table = pa.table({"components": counts[lengths > 0], "length": lengths[lengths > 0]})
        found = table.group_by("components").aggregate([([], "count_all"), ("length", "max")])
        columns = [found[name].cast(kind) for name, kind in zip(found.column_names, COUNTED, strict=True)]
        yield from pa.table(columns, ["components", "n", "longest"]).to_batches()


def usable(batch: pa.RecordBatch, components: int) -> pa.RecordBatch:
    """The rows whose vector has so many components, all finite and not all zero."""
    counts, lengths = measures(batch.column(1))
    return batch.filter(pa.array((counts == components) & (lengths > 0)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    count: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The ``count`` nearest vectors of every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the inner product of the original vectors in double precision; ties
    go to the smaller id. Null and zero vectors and those with null or non-finite
    components take no part, nor do vectors of another length than most. Equal rows
    count once.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    ).where("id is not null and vector is not null")
    counted = rows.mapInArrow(count_lengths, "components int, n long, longest double")
    totals = counted.groupBy("components").agg(F.sum("n").alias("n"), F.max("longest").alias("longest"))
    usual = totals.orderBy(F.desc("n"), F.desc("components")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    components, longest, quantile = usual.components, usual.longest, chi_square_quantile(confidence)

    # About SAMPLE_VALUES numbers at every size of the table.
    share = min(1.0, max(SAMPLE_VALUES // components, 1) / usual.n)
    whole = rows.mapInArrow(lambda batches: (usable(batch, components) for batch in batches), rows.schema)
    sample = whole.select("id", "vector").sample(share, SEED).toArrow()
    if not len(sample):
        sample = whole.select("id", "vector").limit(1).toArrow()
    ids, known = sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks())
    kept = distinct_rows(ids, known)
    cells = Cells(ids[kept], known[kept], longest, usual.n)
    shared = vectors.sparkSession.sparkContext.broadcast(cells)
    names = ["block", "asked", "least", "id", "vector"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = shared.value

        def placed(blocks: np.ndarray, asked: bool, least: np.ndarray, part: pa.RecordBatch) -> pa.RecordBatch:
            marks = pa.array(np.full(len(blocks), asked))
            return pa.RecordBatch.from_arrays([pa.array(blocks), marks, pa.array(least), *part.columns[:2]], names)

        for batch in (usable(batch, components) for batch in batches):
            ids, found = batch.column(0).to_numpy(), _matrix(batch.column(1))
            yield placed(space.block_of(ids, found), False, np.zeros(len(ids)), batch)
            queries = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            for begin in range(0, len(queries), QUERY_ROWS):
                some = queries[begin : begin + QUERY_ROWS]
                asking, blocks, least = space.blocks_for(ids[some], found[some], count, quantile)
                for at in range(0, len(asking), VECTOR_BLOCK):
                    part = asking[at : at + VECTOR_BLOCK]
                    yield placed(blocks[at : at + VECTOR_BLOCK], True, least[part], batch.take(pa.array(some[part])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, tree = -1, [], None
        for batch in batches:
            blocks, asked = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asked[1:] != asked[:-1])) + 1
            for begin, end in zip([0, *edges], [*edges, len(blocks)], strict=True):
                if begin == end:
                    continue
                if blocks[begin] != current:
                    current, held, tree = blocks[begin], [], None
                ids, found = batch.column(3).to_numpy()[begin:end], _matrix(batch.column(4).slice(begin, end - begin))
                if not asked[begin]:
                    held.append((ids, found))
                    continue
                if held:
                    known_ids, known = (np.concatenate(column) for column in zip(*held, strict=True))
                    kept = distinct_rows(known_ids, known)
                    tree, held = ProjectionTree(known_ids[kept], known[kept], longest), []
                if tree is None:  # no vector fell into this block
                    continue
                least = batch.column(2).to_numpy()[begin:end]
                for at in range(0, len(ids), QUERY_ROWS):
                    some = slice(at, at + QUERY_ROWS)
                    near = list(tree.nearest(ids[some], found[some], least[some], count, quantile))
                    columns = [np.concatenate(column) for column in zip(*near, strict=True)]
                    asking = np.repeat(ids[some], [len(best) for best, _ in near])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (asking, *columns)], ["query_id", "vec_id", "score"])

    dealt = rows.mapInArrow(deal, "block long, asked boolean, least double, id long, vector array<double>")
    blocks = dealt.repartition(cells.count, "block").sortWithinPartitions("block", "asked")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocks.mapInArrow(search, "query_id long, vec_id long, score double")
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_embeddings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return nearest_vectors(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
