"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, with no broadcast.
Each task multiplies one block by one shard and keeps the top k per query using partial selection. The
per-shard results are then merged by tree aggregation with bounded fan-in.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelwise.llm.frames import store, make_struct_array
from reelwise.llm.words import lengths_to_offsets
from reelwise.matrices import row_slices
from reelwise.runtime import get_shuffle_parallelism

MAX_SCORES_PER_BATCH = 2**21
MAX_SCORE = 2**63 - 1


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    tile_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, candidate_id, score) rows.

    Ties are broken by the smaller id. If both inputs hold integer vectors, scores are exact longs, clamped on
    overflow; otherwise they are doubles. Shorter vectors are zero-padded. Rows with a null id, a null vector,
    or a null or non-finite component are dropped. Identical rows are deduplicated, but different vectors
    sharing an id are treated separately. Other columns are ignored. The result is empty if either input
    is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        store(_select_valid_vectors(df, id_col, vector_col, element_type))
        for df in (queries, candidates)
    )
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )
    n_partitions = min(
        n_blocks * n_shards * 4, get_shuffle_parallelism(queries.sparkSession)
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled_df = df.select("*", block.alias("block"), shard.alias("shard"))
        return tiled_df.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id)

    blocks = group_by_tile(
        queries.withColumn("variant", F.xxhash64("vector")),
        _hash_bucket(n_blocks),
        _explode_buckets(n_shards),
    )
    shards = group_by_tile(
        candidates, _explode_buckets(n_blocks), _hash_bucket(n_shards)
    )
    schema = f"id long, variant long, shard long, best array<struct<loss: {element_type}, id: long>>"
    top_k_df = blocks.cogroup(shards).applyInArrow(search, schema)

    while n_shards > 1:
        merged_hits = F.slice(
            F.sort_array(F.flatten(F.collect_list("best"))), 1, k
        ).alias("best")
        top_k_df = top_k_df.groupBy(
            "id", "variant", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged_hits)
        n_shards = math.ceil(n_shards / fan_in)
    ranked_df = top_k_df.select(
        F.col("id").alias("query_id"), F.posexplode("best").alias("position", "hit")
    )
    rank = F.col("position") + 1
    score = 0 - F.col("hit.loss")
    return ranked_df.select(
        "query_id",
        rank.alias("rank"),
        F.col("hit.id").alias("candidate_id"),
        score.alias("score"),
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether every component is a finite number, or null if the vector is null."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & is_finite_vector(F.col("vector"))
    ).distinct()


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1).cast("long"))
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top `k` hits in the shard as (negated score, id), so an ascending sort puts the best first."""
    shard = shard.sort_by("id")
    width = pc.max(pc.list_value_length(block["vector"])).as_py() or 0
    queries = _to_padded_matrix(block["vector"], width)
    candidates = _to_padded_matrix(shard["vector"], width)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    candidates_t = candidates.T.astype(float)
    is_large_candidate = _may_lose_precision(candidates)
    mask_value = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf

    k = min(k, len(candidate_ids))
    top_scores = np.empty((len(queries), k), queries.dtype)
    top_ids = np.empty((len(queries), k), np.int64)
    for rows in (
        row_slices(len(queries), MAX_SCORES_PER_BATCH // len(candidate_ids) + 1)
        if k
        else []
    ):
        scores = _compute_inner_products(
            queries[rows], candidates, candidates_t, is_large_candidate
        )
        if exclude_own_id:
            scores[query_ids[rows, None] == candidate_ids] = mask_value
        top_indices = _top_k_indices(scores, k)
        top_scores[rows], top_ids[rows] = (
            np.take_along_axis(scores, top_indices, axis=1),
            candidate_ids[top_indices],
        )
    is_valid = top_scores != mask_value
    hits = make_struct_array(loss=-top_scores[is_valid], id=top_ids[is_valid])
    hits_per_query = pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid.sum(axis=1)).astype(np.int32), hits
    )
    return block.select(["id", "variant", "shard"]).append_column(
        "best", hits_per_query
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _may_lose_precision(vectors: np.ndarray) -> np.ndarray:
    """Flag vectors with a large norm. Between unflagged integer vectors, every partial sum is exact in float64."""
    return np.square(vectors, dtype=float).sum(axis=1) >= 2.0**52


def _compute_inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    candidates_t: np.ndarray,
    is_large_candidate: np.ndarray,
) -> np.ndarray:
    scores = queries.astype(float) @ candidates_t
    if queries.dtype != np.int64:
        return np.nan_to_num(scores, copy=False)

    def compute_exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(object) @ right.T.astype(object)).clip(
            -MAX_SCORE, MAX_SCORE
        )

    with np.errstate(invalid="ignore"):
        scores = scores.astype(np.int64)
    if is_large_candidate.any():
        scores[:, is_large_candidate] = compute_exact_scores(
            queries, candidates[is_large_candidate]
        )
    if (is_large_query := _may_lose_precision(queries)).any():
        scores[is_large_query] = compute_exact_scores(
            queries[is_large_query], candidates
        )
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, best first, breaking ties by the lower index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1)
    has_excess_ties = is_tied.sum(axis=1) > n_remaining
    is_tied[has_excess_ties] &= (
        is_tied[has_excess_ties].cumsum(axis=1) <= n_remaining[has_excess_ties, None]
    )
    indices = np.nonzero(is_above | is_tied)[1].reshape(-1, k)
    ascending_order = np.lexsort(
        (-indices, np.take_along_axis(scores, indices, axis=1))
    )
    return np.take_along_axis(indices, ascending_order[:, ::-1], axis=1)
