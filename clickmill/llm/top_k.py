"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of bounded size, and each task takes one block of each. It
sorts its candidates once per dimension and scans these lists in lockstep, descending where a query is positive and
ascending where it is negative. A row is fully scored the first time it appears in a list. The values at the current
depth give an upper bound on the score of every unseen row, so a query stops as soon as its k-th score exceeds it.

The candidate blocks are searched in rounds of growing size, and each query carries its current k-th result into the
next round as a threshold. The threshold allows early termination, and a task returns only the rows that beat it. As
blocks are random, a round shuffles a small multiple of k rows per query, regardless of how many blocks it covers.

Queries terminate earlier when a few dimensions dominate the score. For dense, evenly distributed vectors most rows
are visited, so the cost approaches that of brute force, but no row is scored more than once per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import concat_ranges, find_runs

_WAVE_GROWTH = 8
_QUERIES_IN_STEP = 256
_NO_SCORE = np.iinfo(np.int64).min
# The inner product of two vectors below this squared norm fits in a long.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: Column, scale: int = 64) -> Column:
    """Quantize each component x to the long floor(scale * x).

    Return null if the vector is null, has a null or non-finite component, or has a norm that could overflow a score.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_LENGTH
    )
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 20, *, block_rows: int = 1 << 14
) -> DataFrame:
    """Return each query's top `k` candidates, excluding itself, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`, as produced by `quantize`; other columns are ignored. Ties go
    to the smaller id. A query with fewer than `k` candidates gets them all. Choose `block_rows` so that a few copies
    of a block fit in a task's memory.

    Rows with a null id or vector are ignored. Shorter vectors are zero-padded. Duplicate candidate rows are ranked
    individually. Queries that share an id get a single ranking, which excludes candidates with that id and combines
    the results of each distinct vector. An empty input returns no rows.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    # Deduplicate first so that hashing fills the blocks evenly. At most k copies of a row can appear in a ranking.
    copies = F.least(F.count("*"), F.lit(k)).alias("copies")
    rows = frames.save(
        _get_valid_vectors(candidates).groupBy("vec_id", "vector").agg(copies)
    )
    query_df = frames.save(_get_valid_vectors(queries).distinct())
    row_blocks, query_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (rows, query_df)
    )

    def search(block_ids: range, round_queries: DataFrame) -> DataFrame:
        with_block = rows.withColumn("block", _block(row_blocks) - block_ids.start)
        round_rows = with_block.where(F.col("block").between(0, len(block_ids) - 1))
        return _search_blocks(
            round_rows, len(block_ids), round_queries, query_blocks, k
        )

    block_ids = range(1)
    results = search(
        block_ids,
        query_df.withColumns(
            dict.fromkeys(["kth_score", "kth_id"], F.lit(None).cast("long"))
        ),
    )
    while block_ids.stop < row_blocks:
        ranked, block_ids = frames.save(_rank_top_k(results, k)), range(
            block_ids.stop, min(_WAVE_GROWTH * block_ids.stop, row_blocks)
        )
        thresholds = (
            ranked.where(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "kth_id", "kth_score")
        )
        results = ranked.drop("rank").union(
            search(block_ids, query_df.join(thresholds, "vec_id", "left"))
        )
    return _rank_top_k(results, k)


def _block(blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "vector"), F.lit(blocks)).cast("long")


def _search_blocks(
    rows: DataFrame, row_blocks: int, asked: DataFrame, query_blocks: int, k: int
) -> DataFrame:
    """Return each query's top rows per `block`, keeping only those that beat its `kth_score` and `kth_id`, if set."""
    query_blocks = max(
        query_blocks,
        math.ceil(rows.sparkSession.sparkContext.defaultParallelism / row_blocks),
    )
    num_partitions = min(2 * row_blocks * query_blocks, frames.MAX_TASKS)

    def group_by_tile(
        df: DataFrame, first_tile: Column, count: int, stride: int
    ) -> GroupedData:
        tiles = F.explode(
            F.sequence(first_tile, first_tile + (count - 1) * stride, F.lit(stride))
        )
        return (
            df.withColumn("tile", tiles)
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    row_tiles = group_by_tile(rows, F.col("block"), query_blocks, row_blocks)
    cogrouped = row_tiles.cogroup(
        group_by_tile(asked, _block(query_blocks) * row_blocks, row_blocks, 1)
    )
    return cogrouped.applyInArrow(
        lambda row_block, query_block: _search_tile(row_block, query_block, k),
        "query_id long, vec_id long, score long",
    )


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _search_tile(row_block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    if not len(row_block):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    row_block = row_block.sort_by("vec_id")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (row_block, query_block)
    )
    ids = row_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    index = SortedLists(ids, _to_matrix(row_block, width))
    queries = _to_matrix(query_block, width)
    kth_scores, kth_ids = (
        query_block[name].fill_null(_NO_SCORE).to_numpy()
        for name in ("kth_score", "kth_id")
    )

    rows, scores = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERIES_IN_STEP):
        batch = slice(start, start + _QUERIES_IN_STEP)
        rows[batch], scores[batch], _ = index.search(
            query_ids[batch], queries[batch], k, kth_scores[batch]
        )
    wins_tie = (scores == kth_scores[:, None]) & (ids[rows] < kth_ids[:, None])
    query_idx, rank = np.nonzero((scores > kth_scores[:, None]) | wins_tie)
    results = {
        "query_id": query_ids[query_idx],
        "vec_id": ids[rows[query_idx, rank]],
        "score": scores[query_idx, rank],
    }
    copies = row_block["copies"].to_numpy()[rows[query_idx, rank]]
    return pa.table(
        {name: np.repeat(values, copies) for name, values in results.items()}
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    matrix = np.zeros((len(table), width), np.int64)
    has_value = (
        np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix


class SortedLists:
    """A block of integer vectors ordered by id, with a sorted index on each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` rows and scores at or above its minimum score, and the number of rows scored."""
        thresholds = np.full(len(queries), min_scores)
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        seen = np.zeros(len(self._ids), bool)
        dims = np.arange(queries.shape[1])
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            depth_slice = slice(depth, depth + depth // 2 + 1)
            active_queries = queries[active]
            low = self._rising[depth_slice]
            high = self._rising[::-1][depth_slice]
            scan_desc = (active_queries > 0).any(axis=0)
            scan_asc = (active_queries < 0).any(axis=0)
            # An all-zero query selects no list and ties on every row, so force a scan of the first list.
            scan_desc[0] |= not active_queries.any(axis=1).all()
            scanned_rows = np.union1d(high[:, scan_desc], low[:, scan_asc])
            new_rows = scanned_rows[~seen[scanned_rows]]
            seen[new_rows], depth = True, depth_slice.stop

            products = _inner_products(active_queries, self._vectors[new_rows])
            query_idx, row_idx = np.nonzero(products >= thresholds[active, None])
            not_self = query_ids[active[query_idx]] != self._ids[new_rows[row_idx]]
            new_results = (
                query_idx[not_self],
                new_rows[row_idx[not_self]],
                products[query_idx, row_idx][not_self],
            )
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], *new_results
            )
            thresholds = np.maximum(thresholds, scores[:, -1])

            # An unseen row that equals the upper bound could still win a tie, so the threshold must exceed the bound.
            bounds = np.where(
                active_queries > 0,
                self._vectors[high[-1], dims],
                self._vectors[low[-1], dims],
            )
            terms = active_queries * bounds.astype(float)
            active = active[
                thresholds[active]
                <= terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
            ]
        return rows, scores, int(seen.sum())


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floating-point arithmetic when it loses no precision."""
    if (
        float(np.abs(queries).sum(axis=1).max()) * float(np.abs(vectors).max(initial=0))
        < 2**53
    ):
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new results into each query's ranking."""
    num_queries, k = rows.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    rows = np.append(rows, new_rows)
    scores = np.append(scores, new_scores)
    order = np.lexsort((rows, ~scores, query_idx))
    top_idx = order[
        concat_ranges(find_runs(query_idx[order])[0], np.full(num_queries, k))
    ].reshape(num_queries, k)
    return rows[top_idx], scores[top_idx]
