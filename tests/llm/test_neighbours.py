"""Tests comparing the block matrix join with a brute-force nearest neighbour search."""

import math

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, lit

from tests.llm.corpus import CONFLICTING_COLUMNS
from zonesift.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_brute_force(actual_df, rows: list[tuple]) -> None:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    expected = []
    for query in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        nearest = [row for row in np.lexsort([ids, -scores])[:6] if row != query][:5]
        expected += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, 1)
        ]
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize("block_values", [neighbours.BLOCK_VALUES, 3000])
def test_search_is_exact_for_duplicates_and_differences_below_8_bit_precision(
    spark, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 16))
    vectors[0::3] = vectors[0]
    vectors[1:1500:3] = vectors[1] + 1e-4 * rng.normal(size=(500, 16))
    rows = list(enumerate(vectors.tolist(), -100))
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(1))
    )
    queries_df = embeddings_df.where(col("vec_id") % 50 == 0)
    assert_matches_brute_force(
        neighbours.nearest_neighbours(
            queries_df, embeddings_df, block_values=block_values
        ),
        rows,
    )


def test_embedding_neighbours(spark, samples):
    embeddings = parquet.read_table(
        samples / "sf0.01" / "embeddings.parquet"
    ).to_pylist()
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    assert_matches_brute_force(
        neighbours.embedding_neighbours(spark, str(samples / "sf0.01")), rows
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (2, [1e300, 0.0]),
        (3, [-1e-300, 0.0]),
        (3, [5.0, 5.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    actual_df = neighbours.nearest_neighbours(
        embeddings_df.where(~col("vec_id").isin(2, 3)), embeddings_df
    )
    assert sorted(actual_df.collect()) == [(1, 1, 2, 1.0), (1, 2, 3, -1.0)]

    empty_df = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, embeddings_df).collect() == []
    assert neighbours.nearest_neighbours(embeddings_df, empty_df).collect() == []
