"""Exact cosine k-nearest-neighbour search: a block matrix join with int8 pruning and float64 rescoring."""

import heapq
import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

# A task holds one query block and one candidate block, each with about this many vector components (32 MB).
BLOCK_VALUES = 1 << 22
# Rows per matrix multiplication tile, and the number of vector components gathered per rescoring batch.
TILE_ROWS = 1024
RESCORE_BATCH_VALUES = 1 << 19
# Allows for floating-point rounding in the computation of the error bounds themselves.
ROUNDING_TOLERANCE = 1e-9


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates by descending cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each is partitioned into blocks, and every
    pair of query and candidate blocks is processed in its own task, so neither side is broadcast. The int8 pass prunes
    a pair only if its error bound rules it out, so the result matches a brute-force search.

    Self-matches are excluded, and ties are broken by the smaller ``vec_id``. Rows with a null id are dropped, as are
    vectors that are null, empty or zero or that contain a null or non-finite component. Only vectors of the same
    dimension are compared. Duplicate ids keep the lexicographically smallest vector. Empty input returns no rows.
    """
    spark = candidates.sparkSession
    queries, n_query_values = _prepare_vectors(queries)
    candidates, n_candidate_values = _prepare_vectors(candidates)
    n_query_blocks = max(1, math.ceil(n_query_values / block_values))
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        min_candidate_blocks, math.ceil(n_candidate_values / block_values)
    )

    # Partition by id rather than by vector so that heavily duplicated vectors do not cause skew.
    queries = queries.withColumn(
        "query_block", pmod(F.hash("vec_id"), n_query_blocks)
    ).withColumn(
        "candidate_block", explode(sequence(lit(0), lit(n_candidate_blocks - 1)))
    )
    candidates = candidates.withColumn(
        "candidate_block", pmod(F.hash("vec_id"), n_candidate_blocks)
    ).withColumn("query_block", explode(sequence(lit(0), lit(n_query_blocks - 1))))
    cogroup_keys = ["dimension", "query_block", "candidate_block"]
    top_k_per_block = (
        queries.groupBy(*cogroup_keys)
        .cogroup(candidates.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = top_k_per_block.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the finite, non-zero vectors deduplicated by id, and an upper bound on their total component count."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).where(
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    n_values = vectors.agg(F.sum(size("embedding"))).first()[0] or 0
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimension", size("embedding")), n_values


class _QuantisedTile(NamedTuple):
    """Vectors with their int8 codes. Each normalised vector is ``scale * code`` plus a residual of norm ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _quantise_block(
    block: pa.Table, useful_copies: float = math.inf
) -> list[_QuantisedTile]:
    """Quantise a block into tiles in ascending id order, keeping the first ``useful_copies`` copies of each vector."""
    ids = block["vec_id"].to_numpy()
    matrix = (
        block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    vector_counts, selected_rows = Counter(), []
    for row in np.argsort(ids):
        vector_bytes = matrix[row].tobytes()
        vector_counts[vector_bytes] += 1
        if vector_counts[vector_bytes] <= useful_copies:
            selected_rows.append(row)

    tiles = []
    for start in range(0, len(selected_rows), TILE_ROWS):
        rows = selected_rows[start : start + TILE_ROWS]
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme components.
        vectors = np.ldexp(
            matrix[rows], -np.frexp(np.abs(matrix[rows]).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        tiles.append(_QuantisedTile(ids[rows], vectors, norms, codes, scales, errors))
    return tiles


def _prune_candidates(
    queries: _QuantisedTile, candidates: _QuantisedTile, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(candidate, query)`` indices that could still be in a query's top ``k``, ordered by candidate."""
    # NumPy has no fast integer matmul. Floats give exact results as long as the sums fit in the mantissa.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    )
    approx_scores = (
        candidates.codes.astype(exact_dtype) @ queries.codes.astype(exact_dtype).T
    ) * np.outer(candidates.scales, queries.scales)
    # By Cauchy-Schwarz, residuals of norms a and b change the dot product of two unit vectors by at most a + b + ab.
    error_bounds = np.outer(1 + candidates.errors, 1 + queries.errors) - (
        1 - ROUNDING_TOLERANCE
    )
    non_self_mask = candidates.ids[:, None] != queries.ids
    if len(candidates.ids) >= k:
        lower_bounds = np.where(non_self_mask, approx_scores - error_bounds, -np.inf)
        thresholds = np.maximum(thresholds, np.partition(lower_bounds, -k, axis=0)[-k])
    return np.nonzero(non_self_mask & (approx_scores + error_bounds >= thresholds))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()

    # Ties go to the smaller id, so only the first k copies of a vector can rank. Keep one extra for a self-match.
    candidate_tiles = _quantise_block(candidates, useful_copies=k + 1)
    results = []
    for query_tile in _quantise_block(queries):
        heaps = [[(-math.inf, 0)] * k for _ in query_tile.ids]
        thresholds = np.full(len(heaps), -np.inf)
        batch_size = max(1, RESCORE_BATCH_VALUES // query_tile.vectors.shape[1])
        for candidate_tile in candidate_tiles:
            all_candidate_rows, all_query_rows = _prune_candidates(
                query_tile, candidate_tile, thresholds, k
            )
            for start in range(0, len(all_query_rows), batch_size):
                query_rows = all_query_rows[start : start + batch_size]
                candidate_rows = all_candidate_rows[start : start + batch_size]
                dot_products = (
                    query_tile.vectors[query_rows]
                    * candidate_tile.vectors[candidate_rows]
                ).sum(axis=1)
                scores = dot_products / (
                    query_tile.norms[query_rows] * candidate_tile.norms[candidate_rows]
                )
                # Candidates arrive in ascending id order, so a score equal to the threshold loses the tie-break.
                for pair in np.flatnonzero(scores > thresholds[query_rows]):
                    heap = heaps[query_rows[pair]]
                    heapq.heappushpop(
                        heap,
                        (
                            float(scores[pair]),
                            -int(candidate_tile.ids[candidate_rows[pair]]),
                        ),
                    )
                    thresholds[query_rows[pair]] = heap[0][0]
        results += [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, negated_id in heap
            if score > -math.inf
        ]
    return pa.Table.from_pylist(results, schema)
