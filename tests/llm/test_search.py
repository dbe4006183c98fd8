"""Tests comparing ranked search with brute-force scoring in plain Python. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from tests.support import assert_same_table
from zonesift.llm import search, search_sql
from zonesift.llm.search import BallTree, TopKResults, SparseVectors
from zonesift.llm.words import lengths_to_offsets


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(
    documents: list[tuple], items: list[tuple], depth: int
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if doc_id is not None and extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score_document(terms: set, counts: Counter) -> int:
        length_norm = 10 + 90 * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms & counts.keys()
        )

    return [
        (item_id, rank, doc_id, -negated_score)
        for item_id, terms in query_terms.items()
        for rank, (negated_score, doc_id) in enumerate(
            sorted(
                (-score_document(terms, counts), key) for key, counts in doc_term_counts
            )[:depth],
            1,
        )
        if negated_score
    ]


def items_table(spark, rows: list[tuple]):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("block_bytes", "shard_entries"),
    [(search.BLOCK_BYTES, search.SHARD_ENTRIES), (6000, 2000)],
)
def test_ranked_search_matches_brute_force(
    spark, monkeypatch, block_bytes, shard_entries
):
    monkeypatch.setattr(search, "SHARD_ENTRIES", shard_entries)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a tie"] * 40,
        *(" ".join(generate_words(seed, seed % 90)) for seed in range(600)),
        "Snake_case x-9",
    ]
    documents = [*enumerate(texts, -3), (None, "one tie"), (0, "one"), (0, "one")]
    random.Random(0).shuffle(documents)
    queries = [
        *EDGE_CASE_TEXTS,
        "TIE tie, tie!",
        "nowhere",
        "CASE 9",
        *(" ".join(generate_words(-seed, 12)) for seed in range(25)),
    ]
    items = [*enumerate(queries), (3, "école"), (None, "snake")]

    actual_df = search.ranked_search(
        table(spark, documents), items_table(spark, items), 7, block_bytes
    )
    assert actual_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        brute_force_search(documents, items, 7), key=repr
    )


def test_benchmark_search_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{samples}/sf0.01/{name}.parquet'"
        )
    expected = connection.sql(search_sql.BEST_DOCUMENTS).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(
        search.benchmark_search(spark, f"{samples}/sf0.01").toArrow(), expected
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, None), (2, "?")], [(1, "?"), (2, None)]),
    ],
)
def test_empty_documents_or_queries_return_no_rows(spark, documents, items):
    assert (
        search.ranked_search(
            table(spark, documents), items_table(spark, items)
        ).collect()
        == []
    )


def test_supports_string_item_ids(spark):
    items_df = spark.createDataFrame([("first", "word")], "item_id string, text string")
    assert search.ranked_search(table(spark, [(5, "a word")]), items_df).first()[
        :3
    ] == ("first", 1, 5)


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)), terms, matrix[rows, terms]
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from([2, 3, 1_000_000]),
    st.integers(2, 9),
)
def test_ball_tree_top_k_is_exact_despite_rounding_and_ties(
    seed, n_docs, max_weight, leaf_size
):
    rng = np.random.default_rng(seed)
    documents = rng.integers(max_weight - 2, max_weight, (n_docs, 6)) * (
        rng.random((n_docs, 6)) < 0.7
    )
    documents[:, 0] += 1
    queries = rng.integers(0, 3, (9, 6)) * 12_345
    doc_ids = rng.permutation(n_docs)
    top_k = TopKResults(len(queries), 3)
    BallTree(doc_ids, to_sparse_vectors(documents), leaf_size).search(
        to_sparse_vectors(queries), top_k
    )
    for scores, actual_scores, actual_ids in zip(
        queries @ documents.T, top_k.scores, top_k.doc_ids
    ):
        expected = [pair for pair in sorted(zip(-scores, doc_ids))[:3] if pair[0]]
        assert [pair for pair in zip(-actual_scores, actual_ids) if pair[0]] == expected


def test_radius_tightens_score_bound_for_documents_with_disjoint_terms():
    documents = 1000 * np.eye(100, dtype=np.int64)
    query = np.ones((1, 100), np.int64)
    root = np.array([1])
    (bound,) = BallTree(np.arange(100), to_sparse_vectors(documents)).bounds(
        np.array([0]), root, to_sparse_vectors(query)
    )
    assert 1000 <= bound < documents.max(axis=0).sum() / 9


def test_ball_tree_prunes_nodes_of_unrelated_topics():
    rng = np.random.default_rng(0)
    topics = np.arange(4096) % 16
    documents = rng.integers(1, 1000, (4096, 160)) * (
        np.arange(160) // 10 == topics[:, None]
    )
    n_visited = BallTree(np.arange(4096), to_sparse_vectors(documents)).search(
        to_sparse_vectors(documents[:16]), TopKResults(16, 10)
    )
    assert n_visited < 16 * (4096 / search.LEAF_SIZE) / 5
