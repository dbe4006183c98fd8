"""Exact BM25 search using ball trees over sparse vectors (Ram and Gray, "Maximum inner-product search", 2012).

A score is the inner product of a query's term weights and a document's term *impacts*, all of them integers. Each task
builds a ball tree over its documents, one shard at a time. Scores within a node are bounded by the centroid's score
plus the radius times the query norm, so the search visits nodes best-first and prunes those that cannot improve the
current top-k. Centroids are integers and square roots are rounded up, so bounds are never underestimated.

Document text is never shuffled: only term counts and each task's top-k results are.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonesift.llm import PickleByValue
from zonesift.llm.words import (
    ROW_BYTES,
    TokenizedTexts,
    build_translation_table,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.sources.files import make_scratch_path

# BM25's k1 in tenths and b in hundredths, and the fixed-point scale factors for weights and impacts.
K1_TENTHS, B_PERCENT = 8, 90
WEIGHT_UNIT, IMPACT_UNIT = 1000, 1_000_000

# Bytes of query text per block. Blocks are broadcast one at a time.
BLOCK_BYTES = 4 << 20
# Approximate number of (document, term) pairs per shard, and maximum number of documents per leaf.
SHARD_ENTRIES, LEAF_SIZE = 1_000_000, 8
# Approximate number of query terms per batched tree traversal, and maximum nodes each query visits per step.
WALKING_TERMS, BALLS_PER_STEP = 8192, 32
# Number of hash buckets for the partial top-k over per-task results, before the final ranking.
TOURNAMENT_GROUPS = 64

_TERM_ALPHABET = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top 10 documents per benchmark item."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranked_search(documents, benchmark, depth=10)


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    depth: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for each item's top ``depth`` documents with a positive score.

    Terms are runs of letters, digits and non-ASCII characters in ``text``, with A-Z lowercased. Text is never
    truncated. A term counts once per item, and its IDF weight is computed over all documents. Ties are broken by
    ascending ``doc_id``. Each ``block_bytes`` block of items requires one scan of the documents.

    Null or empty text has no terms: it never matches and is excluded from corpus statistics. Documents with a null ID
    are dropped, and rows with duplicate IDs are scored separately. Items with the same ID, including null, are merged
    into one query with all their terms. Other columns are ignored, and the result is empty if either input is empty.
    """
    if depth < 1:
        raise ValueError(f"depth must be at least 1, not {depth}")
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(spark, "search")
    texts = documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).dropna()
    schema = (
        StructType()
        .add("item_id", items.schema["item_id"].dataType)
        .add("doc_id", "long")
        .add("score", "long")
    )

    result_paths = [
        _search_block(texts, block, depth, schema, f"{scratch_dir}/{block_idx}")
        for block_idx, block in enumerate(_query_blocks(items, block_bytes))
    ]
    results = spark.read.schema(schema).parquet(*result_paths)
    for partition_cols in ["item_id", pmod(xxhash64("doc_id"), TOURNAMENT_GROUPS)], [
        "item_id"
    ]:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
        )
        results = results.withColumn("rank", rank).where(col("rank") <= depth)
    return results.select("item_id", "rank", "doc_id", "score")


class SparseVectors(NamedTuple):
    """Integer vectors in CSR format: vector ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``values``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class _QueryBlock(NamedTuple):
    """A block of queries, with terms encoded as indices into a shared ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    vectors: SparseVectors


def _query_blocks(items: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    """Group items into query blocks, yielding each block once it reaches or exceeds ``block_bytes``."""
    id_type = to_arrow_type(items.schema["item_id"].dataType)

    def build_block(rows: list) -> _QueryBlock:
        item_ids, texts = zip(*rows)
        words = TokenizedTexts(pa.array(texts, pa.binary()), _TERM_ALPHABET)
        vocabulary, _ = words.distinct()
        return _QueryBlock(
            pa.array(item_ids, id_type), vocabulary, _term_counts(words, vocabulary)
        )

    merged_text = concat_ws(" ", collect_set(col("text").cast("string"))).cast("binary")
    buffer, buffer_bytes = [], 0
    for item_id, text in items.groupBy("item_id").agg(merged_text).toLocalIterator():
        buffer.append((item_id, text))
        buffer_bytes += len(text) + ROW_BYTES
        if buffer_bytes >= block_bytes:
            yield build_block(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _search_block(
    texts: DataFrame, block: _QueryBlock, depth: int, schema: StructType, folder: str
) -> str:
    """Write each task's top-k results for one query block and return the output path.

    Terms outside the query vocabulary contribute nothing to a score, so the texts are scanned once and reduced to their
    lengths and query term counts. Both the corpus statistics and the trees are built from those.
    """
    spark = texts.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(block.vocabulary)
    term_counts = texts.mapInArrow(
        partial(_count_terms, shared=broadcast_vocabulary),
        "doc_id long, length long, terms binary, counts binary",
    )
    corpus_stats = Observation()
    metrics = count_if(col("length") > 0).alias("n_documents"), zeroifnull(
        F.sum("length")
    ).alias("n_terms")
    matching = term_counts.observe(corpus_stats, *metrics).where(
        octet_length("terms") > 0
    )
    matching.write.option("parquet.enable.dictionary", False).parquet(
        f"{folder}/counts", compression="zstd"
    )
    broadcast_vocabulary.destroy()
    term_counts = spark.read.schema(term_counts.schema).parquet(f"{folder}/counts")

    doc_freqs = (
        term_counts.select("terms")
        .mapInArrow(
            partial(_count_document_frequencies, size=len(block.vocabulary)),
            "term long, documents long",
        )
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    weights = np.zeros(len(block.vocabulary), np.int64)
    idf_ratios = (2 * corpus_stats.get["n_documents"] + 2) / (
        2 * doc_freqs["documents"].to_numpy() + 1
    )
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(WEIGHT_UNIT * math.log(ratio)) for ratio in idf_ratios
    ]

    queries = block.vectors._replace(values=weights.take(block.vectors.terms))
    broadcast_queries = spark.sparkContext.broadcast(
        PickleByValue((block.item_ids, queries))
    )
    search = partial(
        _search_shards, shared=broadcast_queries, depth=depth, **corpus_stats.get
    )
    term_counts.mapInArrow(search, schema).write.parquet(f"{folder}/found")
    broadcast_queries.destroy()
    return f"{folder}/found"


def _term_counts(words: TokenizedTexts, vocabulary: pa.Array) -> SparseVectors:
    """Count the occurrences of each vocabulary term per text. Terms are compared by bytes, not by hash."""
    term_ids = (
        pc.index_in(to_binary_array(*words.spelled()), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    text_keys = np.repeat(np.arange(len(words.counts)) << 32, words.counts)
    pairs, counts = np.unique((text_keys | term_ids)[term_ids >= 0], return_counts=True)
    return SparseVectors(
        np.searchsorted(pairs >> 32, np.arange(len(words.counts) + 1)),
        pairs & 0xFFFFFFFF,
        counts,
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    # The vocabulary index is rebuilt for each slice, so make slices at least as large as the vocabulary.
    for batch in slice_batches(batches, size=max(shared.value.nbytes, 1 << 20)):
        words = TokenizedTexts(batch["text"], _TERM_ALPHABET)
        offsets, terms, counts = _term_counts(words, shared.value)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": words.counts,
                "terms": to_binary_array(terms.astype("<u4"), offsets),
                "counts": to_binary_array(counts.astype("<u4"), offsets),
            }
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        np.add.at(counts, from_binary_array(batch["terms"], "<u4")[0], 1)
    yield pa.record_batch(
        {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    depth: int,
    n_documents: int,
    n_terms: int,
) -> Iterator[pa.RecordBatch]:
    """Search shards sequentially, using the top-k from earlier shards as the pruning threshold for later ones."""
    item_ids, queries = shared.value
    top_k = TopKResults(len(item_ids), depth)
    for shard in slice_batches(batches, "terms", 4 * SHARD_ENTRIES):
        terms, offsets = from_binary_array(shard["terms"], "<u4")
        counts = 1000 * from_binary_array(shard["counts"], "<u4")[0].astype(np.int64)
        # Use Python integers, since the product may overflow 64 bits in a very large corpus.
        norms = [
            100 - B_PERCENT + B_PERCENT * n * n_documents // n_terms
            for n in shard["length"].to_pylist()
        ]
        impacts = (
            IMPACT_UNIT
            * counts
            // (counts + K1_TENTHS * np.repeat(norms, np.diff(offsets)))
        )
        BallTree(
            shard["doc_id"].to_numpy(), SparseVectors(offsets, terms, impacts)
        ).search(queries, top_k)
    query_idx, rank = np.nonzero(top_k.scores)
    columns = [
        item_ids.take(query_idx),
        top_k.doc_ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    ]
    yield pa.record_batch(columns, ["item_id", "doc_id", "score"])


class TopKResults:
    """Running top-k documents per query, in descending score order. Empty slots have a score of zero."""

    def __init__(self, n_queries: int, depth: int):
        self.scores = np.zeros((n_queries, depth), np.int64)
        self.doc_ids = np.full((n_queries, depth), np.iinfo(np.int64).min)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank their query's current k-th result."""
        thresholds = self.scores[query_idx, -1]
        return (scores > thresholds) | (
            (scores == thresholds) & (doc_ids < self.doc_ids[query_idx, -1])
        )

    def offer(
        self, query_idx: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge scored candidates into each query's top-k."""
        qualifies = self.admits(query_idx, scores, doc_ids)
        updated_queries = np.unique(query_idx[qualifies])
        depth = self.scores.shape[1]
        query_idx = np.append(updated_queries.repeat(depth), query_idx[qualifies])
        scores = np.append(self.scores[updated_queries], scores[qualifies])
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids[qualifies])
        order = np.lexsort((doc_ids, -scores, query_idx))
        top_idx = order[_positions_in_group(query_idx[order]) < depth].reshape(
            -1, depth
        )
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_idx],
            doc_ids[top_idx],
        )


class BallTree:
    """A balanced ball tree over non-empty vectors. The root is node 1; node ``i`` has children ``2i`` and ``2i + 1``.

    A node lies in the subspace of its documents' terms, so other query terms do not count toward the query norm.
    Each (node, term) *cell* stores the centroid coordinate and the *reach*: the radius along that term's axis.
    """

    def __init__(
        self, doc_ids: np.ndarray, documents: SparseVectors, leaf_size: int = LEAF_SIZE
    ):
        n_docs = len(doc_ids)
        height = (math.ceil(n_docs / leaf_size) - 1).bit_length()
        self._leaf_size = leaf_size
        self._first_leaf = 1 << height
        self._least_ids = np.full(2 << height, np.iinfo(np.int64).max)
        squared_radii = np.zeros(2 << height, np.int64)

        # Build all nodes of a level at once, keeping the entries sorted by (node, term).
        doc_idx = np.repeat(np.arange(n_docs), np.diff(documents.bounds))
        terms = documents.terms
        values = documents.values
        doc_nodes = np.ones(n_docs, np.int64)
        order = _stable_argsort(terms)
        cells = []
        for level in range(height + 1):
            doc_idx = doc_idx.take(order)
            terms = terms.take(order)
            values = values.take(order)
            keys = (doc_nodes << 32).take(doc_idx) | terms
            starts = np.flatnonzero(np.diff(keys, prepend=0) != 0)
            lengths = np.diff(starts, append=len(keys))
            keys = keys.take(starts)
            node_sizes = np.bincount(doc_nodes)
            centroids = np.add.reduceat(values, starts) // node_sizes.take(keys >> 32)
            axis_radii = np.maximum.reduceat(values, starts) - centroids
            cells.append(
                (keys, centroids.astype(np.int32), axis_radii.astype(np.int32))
            )

            squared_distances = _sum_by_group(
                doc_idx, values * (values - 2 * centroids.repeat(lengths)), n_docs
            )
            squared_distances += _sum_by_group(
                keys >> 32, centroids**2, len(node_sizes)
            ).take(doc_nodes)
            np.maximum.at(squared_radii, doc_nodes, squared_distances)
            np.minimum.at(self._least_ids, doc_nodes, doc_ids)
            if level < height:
                # Split each node at the median projection onto the line from its centroid to its farthest document.
                is_farthest = _rank_within_group(doc_nodes, -squared_distances) == 0
                direction = (
                    np.add.reduceat(values * is_farthest.take(doc_idx), starts)
                    - centroids
                )
                ranks = _rank_within_group(
                    doc_nodes,
                    _sum_by_group(doc_idx, values * direction.repeat(lengths), n_docs),
                )
                doc_nodes = 2 * doc_nodes + (2 * ranks >= node_sizes.take(doc_nodes))
                order = _stable_argsort(doc_nodes.take(doc_idx))

        self._keys, self._centroids, self._reaches = map(np.concatenate, zip(*cells))
        self._radii = _sqrt_upper_bound(squared_radii)
        # Leaf cells are stored last and are the only cells with posting lists.
        self._entry_bounds = lengths_to_offsets(
            np.pad(lengths, (len(self._keys) - len(lengths), 0))
        )
        slots = _rank_within_group(doc_nodes, doc_ids)
        self._entry_seats = slots.take(doc_idx)
        self._entry_values = values
        self._seated = np.zeros((2 << height, leaf_size), np.int64)
        self._seated[doc_nodes, slots] = doc_ids

    def search(self, queries: SparseVectors, top_k: TopKResults) -> int:
        """Update ``top_k`` with this tree's qualifying documents and return the number of leaf visits."""
        batch_starts = np.flatnonzero(
            np.diff(queries.bounds[:-1] // WALKING_TERMS, prepend=-1)
        )
        batch_ranges = pairwise([*batch_starts, len(queries.bounds) - 1])
        return sum(
            self._walk(np.arange(start, end), queries, top_k)
            for start, end in batch_ranges
        )

    def bounds(
        self, query_idx: np.ndarray, nodes: np.ndarray, queries: SparseVectors
    ) -> np.ndarray:
        """Return an upper bound on document scores for each (query, node) pair."""
        pair_idx, cell_idx, weights = self._shared_cells(query_idx, nodes, queries)
        centroid_scores = _sum_by_group(
            pair_idx, weights * self._centroids.take(cell_idx), len(nodes)
        )
        radius_margin = self._radii.take(nodes) * _sqrt_upper_bound(
            _sum_by_group(pair_idx, weights**2, len(nodes))
        )
        axis_margin = _sum_by_group(
            pair_idx, weights * self._reaches.take(cell_idx), len(nodes)
        )
        return centroid_scores + np.minimum(radius_margin, axis_margin)

    def _walk(
        self, query_idx: np.ndarray, queries: SparseVectors, top_k: TopKResults
    ) -> int:
        """Run a best-first search, storing the frontier as parallel arrays of query indices, nodes and upper bounds."""
        nodes = np.ones(len(query_idx), np.int64)
        leaf_visits = 0
        upper_bounds = self.bounds(query_idx, nodes, queries)
        while (
            can_improve := top_k.admits(
                query_idx, upper_bounds, self._least_ids.take(nodes)
            )
        ).any():
            query_idx = query_idx[can_improve]
            nodes = nodes[can_improve]
            upper_bounds = upper_bounds[can_improve]
            deferred = _rank_within_group(query_idx, -upper_bounds) >= BALLS_PER_STEP
            leaf_mask = ~deferred & (nodes >= self._first_leaf)
            inner_mask = ~deferred & (nodes < self._first_leaf)
            top_k.offer(*self._scores(query_idx[leaf_mask], nodes[leaf_mask], queries))
            leaf_visits += int(leaf_mask.sum())

            child_query_idx = query_idx[inner_mask].repeat(2)
            children = (2 * nodes[inner_mask, None] + [0, 1]).ravel()
            upper_bounds = np.append(
                upper_bounds[deferred], self.bounds(child_query_idx, children, queries)
            )
            query_idx = np.append(query_idx[deferred], child_query_idx)
            nodes = np.append(nodes[deferred], children)
        return leaf_visits

    def _scores(
        self, query_idx: np.ndarray, leaves: np.ndarray, queries: SparseVectors
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, exact score and ID of each document in the given leaves. Empty slots score zero."""
        pair_idx, cell_idx, weights = self._shared_cells(query_idx, leaves, queries)
        starts = self._entry_bounds.take(cell_idx)
        lengths = self._entry_bounds.take(cell_idx + 1) - starts
        entries = expand_ranges(starts, lengths)
        slots = (pair_idx * self._leaf_size).repeat(lengths) + self._entry_seats.take(
            entries
        )
        scores = _sum_by_group(
            slots,
            weights.repeat(lengths) * self._entry_values.take(entries),
            len(leaves) * self._leaf_size,
        )
        return query_idx.repeat(self._leaf_size), scores, self._seated[leaves].ravel()

    def _shared_cells(
        self, query_idx: np.ndarray, nodes: np.ndarray, queries: SparseVectors
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index, cell index and weight of each term shared by a (query, node) pair."""
        starts = queries.bounds.take(query_idx)
        lengths = queries.bounds.take(query_idx + 1) - starts
        entries = expand_ranges(starts, lengths)
        keys = (nodes << 32).repeat(lengths) | queries.terms.take(entries)
        cell_idx = np.searchsorted(self._keys, keys)
        matched = np.flatnonzero(self._keys.take(cell_idx, mode="clip") == keys)
        return (
            np.arange(len(nodes)).repeat(lengths)[matched],
            cell_idx[matched],
            queries.values.take(entries[matched]),
        )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum values per group as integers; ``bincount`` would lose precision by casting to float64."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values)
    return sums


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return integer upper bounds on the square roots, regardless of floating-point rounding."""
    roots = np.sqrt(squares).astype(np.int64)
    return roots + (roots * roots < squares)


def _positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _rank_within_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based ascending rank within its group."""
    order = np.lexsort((values, groups))
    ranks = np.empty_like(order)
    ranks[order] = _positions_in_group(groups[order])
    return ranks


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting to the smallest dtype so NumPy can use radix sort where possible."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")
