"""Exact top-k search by inner product, block at a time.

The table is cut into ranges of vectors with the same largest component, and
the queries into slices.  Each pair of range and slice is one bounded group.
Inside it, vectors lie in small blocks with the extremes of every component.
A query's weights times these extremes bound its scores in a block.  Blocks are
scored from the highest bound down, until the bounds fall below the query's
k-th best score.  Each query first searches the range it lies in itself; the
k-th best score found there bounds its search everywhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.components import written

#: Vectors in a block.
BLOCK = 64
#: Components in a range of vectors, and in a slice of queries: at most, and at least if there are enough.
MOST_VALUES, LEAST_VALUES = 1 << 22, 1 << 16
#: No score, below every other one.
NONE = np.iinfo(np.int64).min


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers, held within 64 bits."""
    most = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * max(a.shape[1], 1)
    for kind, exact in ((np.float32, 2.0**24), (np.float64, 2.0**53)):
        if most < exact:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = a.astype(object) @ b.astype(object).T
    return np.clip(whole, NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best_in_blocks(
    queries: np.ndarray, own: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors, apart from its ``own`` one and those below ``least``.

    Higher scores come first, then smaller ids; unfilled places score ``NONE``.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    order = np.lexsort((ids, vectors.argmax(axis=1) if width else ids))
    vectors, ids, starts = vectors[order], ids[order], np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = products(np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), np.hstack([highest, lowest]))
    ranked = np.argsort(-bounds, axis=1, kind="stable")
    scores, found = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    first, n = 0, 1
    while first < len(starts):
        # The next blocks of every query, scored block by block for all queries that still need them.
        blocks = ranked[:, first : first + n]
        needed = np.take_along_axis(bounds, blocks, 1) >= np.maximum(scores[:, -1], least)[:, None]
        rows, blocks = np.nonzero(needed)[0], blocks[needed]
        if not len(rows):
            break
        order = np.argsort(blocks, kind="stable")
        rows, blocks = rows[order], blocks[order]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(blocks)) + 1):
            inside, asking = slice(starts[blocks[part[0]]], starts[blocks[part[0]]] + BLOCK), rows[part]
            new = products(queries[asking], vectors[inside])
            new[(ids[inside] == own[asking, None]) | (new < least[asking, None])] = NONE
            better = new.max(axis=1) >= np.maximum(scores[asking, -1], NONE + 1)
            asking, new = asking[better], new[better]
            both = np.hstack([scores[asking], new])
            names = np.hstack([found[asking], np.broadcast_to(ids[inside], new.shape)])
            best = np.lexsort((names, ~both), axis=1)[:, :k]
            scores[asking], found[asking] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        first, n = first + n, 2 * n
    return scores, found


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The best vectors of each query inside each group (``part``, ``slice``) that holds both."""

    def group(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, least, ids = asked["query_id"].to_numpy(), asked["least"].to_numpy(), held["vec_id"].to_numpy()
        scores = found = np.empty((len(own), 0), np.int64)
        if len(own) and len(ids):
            scores, found = best_in_blocks(_matrix(asked["weights"]), own, least, _matrix(held["weights"]), ids, k)
        filled = scores > NONE
        rows = np.nonzero(filled)[0]
        return pa.table({"query_id": own[rows], "vec_id": found[filled], "score": scores[filled]})

    queries = queries.toDF(*queries.columns)  # both sides come from one table
    groups = queries.groupBy("part", "slice").cogroup(vectors.groupBy("part", "slice"))
    return groups.applyInArrow(group, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``weights`` (an array of whole numbers); the
    queries are its rows for which the SQL condition ``is_query`` on ``vec_id``
    holds.  Every vector but the query itself is searched.  Ties go to the
    smaller id; with fewer than ``k`` others, all are returned.

    A shorter vector counts as ending in zeros.  A row without ``vec_id``, or
    with a null array or component, takes no part.  Rows that repeat a
    ``vec_id`` are one vector, the largest of them.  Scores beyond 64 bits
    stay at the limit.
    """
    known = vectors.where("vec_id is not null and weights is not null and forall(weights, x -> x is not null)")
    known = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.col("weights").cast("array<long>")).alias("weights"))
    known = written(known, "vectors")
    asked = F.when(F.expr(is_query), F.size("weights"))
    values, query_values = (x or 0 for x in known.agg(F.sum(F.size("weights")), F.sum(asked)).first())
    in_range = min(max(values // 32, LEAST_VALUES), MOST_VALUES)
    largest = F.array_position("weights", F.array_max("weights"))
    ranges = known.repartitionByRange(values // in_range + 1, F.size("weights"), largest, "vec_id")
    ranges = written(ranges.withColumn("part", F.spark_partition_id()), "vector-ranges")
    n_ranges = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    n_slices = query_values // MOST_VALUES + 1

    queries = ranges.where(is_query).withColumnRenamed("vec_id", "query_id")
    queries = queries.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(n_slices)).cast("int"))
    near = written(_search(
        queries.withColumns({"slice": F.lit(0), "least": F.lit(int(NONE))}), ranges.withColumn("slice", F.lit(0)), k
    ), "near-vectors")

    least = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    far = queries.join(least, "query_id", "left").na.fill({"least": int(NONE)}).withColumnRenamed("part", "home")
    far = far.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_ranges - 1)))).where("part != home").drop("home")
    slices = ranges.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = near.union(_search(far, slices, k)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_components(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and the whole-number ``weights`` floor(``scale`` * x) of each ``embedding``.

    An embedding that is null, or holds a null or a component that isn't finite, is left out.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), weights.alias("weights"))
