"""Exact top-k search by integer inner product, with pivot-based pruning (LAESA; Micó, Oncina and Vidal, 1994).

Each task holds a block of vectors with their distances to a set of pivots. By the triangle inequality,
the largest difference between a query's and a vector's pivot distances is a lower bound on the distance
between them, which gives an upper bound on their inner product. Vectors are scored in descending order
of upper bound until all remaining bounds are below the k-th best score.

Query blocks are cross-joined with vector blocks in successive batches. Each batch uses the k-th best hit
so far as its threshold, so it prunes more candidates and returns only the few hits that beat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import stage

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62
# Margin added to the upper bounds, relative to the squared norms. Far exceeds the rounding error of the distances.
_TOLERANCE = 1e-9
_MAX_LONG = 2**63 - 1
# A batch has at most this many times the blocks already searched, so it finds about this many times k hits.
_BATCH_GROWTH_FACTOR = 8


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), returning `vec_id` and `vector`.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough for
    scores to overflow. For duplicate ids, the lexicographically largest vector is kept.
    """
    scaled = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale:d} * double(x)) AS v",
    )
    # This also filters invalid components: a null makes the sum null, and NaN compares greater than any number.
    valid = scaled.filter(
        F.expr("aggregate(v, 0D, (total, x) -> total + x * x)") < _MAX_SQUARED_NORM
    ).dropna()
    return valid.groupBy("vec_id").agg(
        F.expr("max(transform(v, x -> floor(x))) AS vector")
    )


class PivotTable:
    """An index over a block of vectors, storing their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_pivots: int):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(float)
        self._squared_norms = (points**2).sum(axis=1)
        pivots = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(num_pivots, len(points))):
            pivots.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - pivots[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivots)
        self._distances = np.array(distances)
        self.scored = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        query_id: int,
        threshold: tuple[int, int] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores, excluding `query_id`. `scored` counts the inner products computed.

        `threshold` is the (id, score) of a hit from another block that every result must outrank.
        """
        threshold_id, threshold_score = threshold or (query_id, -_MAX_LONG)
        ids = np.full(k, threshold_id)
        scores = np.full(k, threshold_score)
        upper_bounds = self._ceilings(query.astype(float))
        # Keep candidates that can at best tie, since they may still win the tie-break on id.
        candidates = np.flatnonzero(
            (upper_bounds >= threshold_score) & (self._ids != query_id)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        batch_size = 2 * k
        while len(candidates):
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            self.scored += len(rows)
            batch_scores = self._vectors[rows] @ query
            meets_cutoff = batch_scores >= scores[-1]
            ids = np.append(ids, self._ids[rows[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_idx = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_idx], scores[top_idx]
            candidates = candidates[upper_bounds[candidates] >= scores[-1]]
            batch_size *= 2
        return ids[ids != threshold_id], scores[ids != threshold_id]

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        pivot_distances = np.linalg.norm(self._pivots - query, axis=1)
        distance_lower_bounds = np.abs(self._distances - pivot_distances[:, None]).max(
            axis=0
        )
        squared_norm_sums = self._squared_norms + query @ query
        return (
            squared_norm_sums - distance_lower_bounds**2
        ) / 2 + _TOLERANCE * squared_norm_sums.max()


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to `dim` components."""
    vectors = (
        pc.list_slice(vectors, 0, dim)
        if dim
        else pa.array([[]] * len(vectors), vectors.type)
    )
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_pivots: int = 32,
    vector_block_size: int = 8_192,
    query_block_size: int = 16_384,
    tiles_per_batch: int = 50_000,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. A query never matches the vector with its own id,
    ties go to the smaller id, and shorter vectors are zero-padded. The block sizes limit task memory, and
    `tiles_per_batch`, the number of query/vector block pairs per batch, limits shuffle disk usage.
    None of these sizes affects the result.
    """
    if min(k, num_pivots) < 1:
        raise ValueError("k and pivots must be positive")
    # A block is a range of id hashes, so each batch scans only its own range of the sorted files.
    hashed = vectors.selectExpr(
        "vec_id", "vector", "shiftrightunsigned(xxhash64(vec_id), 2) AS place"
    )
    vectors = stage(hashed.sortWithinPartitions("place"), "vectors")
    queries = stage(queries.select("vec_id", "vector"), "queries")
    grid_cols = 1 + vectors.count() // vector_block_size
    grid_rows = 1 + queries.count() // query_block_size
    hash_span = 1 + 2**62 // grid_cols
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    top_hits = queries.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
    )
    for batch in iter_block_batches(grid_cols, max(1, tiles_per_batch // grid_rows)):
        batch_vectors = vectors.filter(
            F.col("place").between(batch.start * hash_span, batch.stop * hash_span - 1)
        )
        vector_tiles = batch_vectors.selectExpr(
            "vec_id",
            "vector",
            f"explode(sequence(0L, {grid_rows - 1})) AS row",
            f"place DIV {hash_span} AS column",
        )
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "array(vec_id, score) AS bar"
        )
        query_tiles = queries.join(thresholds, "vec_id", "left").selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {grid_rows}) AS row",
            f"explode(sequence({batch[0]}L, {batch[-1]}L)) AS column",
        )
        hits = _search_tiles(
            vector_tiles, query_tiles, grid_rows * len(batch), k, num_pivots
        ).unionByName(top_hits.drop("rank"))
        top_hits = stage(
            hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
                F.col("rank") <= k
            ),
            "best",
        )
    return top_hits


def iter_block_batches(num_blocks: int, max_batch_size: int) -> Iterator[range]:
    """Yield consecutive ranges of block indices, growing in length up to `max_batch_size`."""
    start = 0
    while start < num_blocks:
        end = min(
            num_blocks,
            start + min(max_batch_size, _BATCH_GROWTH_FACTOR * max(start, 1)),
        )
        yield range(start, end)
        start = end


def _search_tiles(
    vectors: DataFrame, queries: DataFrame, num_tiles: int, k: int, num_pivots: int
) -> DataFrame:
    """Return each query's top hits that outrank its threshold (`bar`) within each (`row`, `column`) tile."""

    def search_tile(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(vector_block) and len(query_block):
            dim = pc.max(pc.list_value_length(vector_block["vector"])).as_py()
            table = PivotTable(
                vector_block["vec_id"].to_numpy(),
                _to_matrix(vector_block["vector"], dim),
                num_pivots,
            )
            query_ids = query_block["vec_id"].to_numpy()
            thresholds = query_block["bar"].to_pylist()
            for query_id, query, threshold in zip(
                query_ids, _to_matrix(query_block["vector"], dim), thresholds
            ):
                hits.append(
                    np.array(
                        np.broadcast_arrays(
                            query_id, *table.search(query, k, query_id, threshold)
                        )
                    )
                )
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    # Tiles are small but expensive to search, so set the partition count explicitly to prevent coalescing.
    left, right = (
        df.repartition(2 * num_tiles, "row", "column").groupBy("row", "column")
        for df in (vectors, queries)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
