"""Sequence packing that places topically related documents in the same training sequence.

The corpus is partitioned into shards of bounded size, each with a BM25 inverted index over token ids. Documents are
assigned to shards by their top TF-IDF term, which co-locates likely neighbours regardless of corpus size. The first
document of a sequence is its *seed*. Its highest-scoring unused neighbours fill the sequence, and the document that
overflows becomes the next seed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    lit,
    pmod,
    xxhash64,
)

from zonesift.llm.tokens import TokenTable, tokenise
from zonesift.llm.words import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.operators.skew import get_task_count

SHARD_TOKENS = 2_000_000
# Fixed per-document overhead used when sizing shards, so that a shard of tiny documents is also bounded.
DOCUMENT_TOKENS = 100
# Terms in more than DENSE_SHARE of a shard's documents store their postings as dense rows. With at most PAIRS_AT_ONCE
# document pairs in a shard, those rows are summed for all seeds up front, which is faster and gives the same scores.
DENSE_SHARE, PAIRS_AT_ONCE = 1 / 16, 1 << 24
# Weights are quantised to multiples of this, so that sums are exact in any order and rounding cannot affect ties.
WEIGHT_UNIT = 1 / 256
# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def packed_sequence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with a checksum of their token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_sequences(tokenise(documents), window=1024)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pack_sequences(
    tokens: TokenTable, window: int = 1024, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Split tokenised documents into pieces that fill ``window``-token sequences, with each token in exactly one piece.

    A piece covers ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens. It stores them in
    ``ids`` as little-endian 32-bit integers and begins at ``offset`` in sequence ``sequence_id``. Only the last
    sequence of a shard can be short. Sequence ids are unique but not consecutive. Term statistics are corpus-wide. All
    of a seed's terms form the query, and retrieval is exact but limited to unused documents in the same shard.

    Documents of any length are split as often as needed. Ties are broken by the smaller ``doc_id``, which also decides
    the next document when a seed has no neighbours left. Duplicate rows are each packed. Empty input returns no rows.
    """
    n_documents, n_tokens = tokens.rows.agg(
        count("*"), coalesce(F.sum("n_tokens"), lit(0))
    ).first()
    frequency_table = (
        tokens.rows.select("ids")
        .mapInArrow(
            partial(
                _count_document_frequencies,
                dtype=tokens.dtype,
                size=tokens.vocabulary_size,
            ),
            "term long, count long",
        )
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    doc_frequencies = np.zeros(tokens.vocabulary_size)
    doc_frequencies[frequency_table["term"].to_numpy()] = frequency_table[
        "count"
    ].to_numpy()
    idf = np.log1p(
        (n_documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
    ).astype(np.float32)
    dtype = tokens.dtype
    mean_length = n_tokens / max(n_documents, 1)

    @arrow_udf("int")
    def get_top_term(ids: pa.Array) -> pa.Array:
        decoded_batches = (
            from_binary_array(batch["ids"], dtype)
            for batch in slice_batches([pa.record_batch({"ids": ids})], "ids")
        )
        return pa.array(
            [
                term
                for batch in decoded_batches
                for term in _top_tfidf_terms(*batch, idf)
            ],
            pa.int32(),
        )

    # Range-partition the corpus by top term into equal shards. Each document is hashed to a position in its term's
    # range, so a hot term spans many shards. The number of ranges is bounded by the vocabulary size.
    with_top_term = tokens.rows.withColumn("term", get_top_term("ids"))
    term_ranges = (
        with_top_term.groupBy("term")
        .agg(F.sum(col("n_tokens") + DOCUMENT_TOKENS).alias("extent"))
        .withColumn(
            "begin", F.sum("extent").over(Window.orderBy("term")) - col("extent")
        )
    )
    position = col("begin") + pmod(xxhash64("doc_id"), "extent")

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        index = _InvertedIndex(
            *from_binary_array(shard["ids"].combine_chunks(), dtype), idf, mean_length
        )
        order = _greedy_order(index, shard["n_tokens"].to_pylist(), window)
        return _split_at_boundaries(
            shard.take(order), dtype, window, first_sequence=key[0].as_py() << 32
        )

    # Assign shards to tasks round-robin, since hash partitioning so few large groups would cause skew.
    n_tasks = get_task_count(tokens.rows.sparkSession)
    return (
        with_top_term.join(broadcast(term_ranges), "term", "left")
        .select(
            "doc_id", "n_tokens", "ids", floor(position / shard_tokens).alias("shard")
        )
        .withColumn("task", (col("shard") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("shard", "task")
        .applyInArrow(pack_shard, PIECES_SCHEMA)
    )


def _term_counts(
    ids: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-document term frequencies as ``(document, term, count)`` arrays, ordered by document."""
    term_bits = size.bit_length()
    doc_indices = np.arange(
        len(offsets) - 1,
        dtype=np.uint32 if len(offsets) << term_bits < 1 << 32 else np.uint64,
    )
    packed_keys, counts = np.unique(
        np.repeat(doc_indices << term_bits, np.diff(offsets)) | ids, return_counts=True
    )
    return (
        (packed_keys >> term_bits).astype(np.int32),
        (packed_keys & (1 << term_bits) - 1).astype(ids.dtype),
        counts,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(
            _term_counts(*from_binary_array(batch["ids"], dtype), size)[1],
            minlength=size,
        )
    yield pa.record_batch({"term": np.flatnonzero(counts), "count": counts[counts > 0]})


def _top_tfidf_terms(
    ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> list[int]:
    """Return each document's top TF-IDF term, breaking ties by the smallest term id."""
    doc_indices, terms, counts = _term_counts(ids, offsets, len(idf))
    tfidf = counts * idf.take(terms)
    doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    max_indices = np.flatnonzero(
        tfidf == np.maximum.reduceat(tfidf, doc_starts).take(doc_indices)
    )
    return terms[max_indices[np.searchsorted(max_indices, doc_starts)]].tolist()


class _InvertedIndex:
    """Per-shard index mapping each term to the documents that contain it and its BM25 weight in each."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
    ):
        self._size = len(offsets) - 1
        doc_indices, self._terms, counts = _term_counts(ids, offsets, len(idf))
        counts = counts.astype(np.float32)
        length_norms = (K1 * (1 - B + B * np.diff(offsets) / mean_length)).astype(
            np.float32
        )
        saturated_tf = counts * (K1 + 1) / (counts + length_norms.take(doc_indices))
        weights = np.ceil(idf.take(self._terms) * saturated_tf / WEIGHT_UNIT)
        self._term_bounds = np.searchsorted(
            doc_indices, np.arange(self._size + 1, dtype=np.int32)
        ).tolist()

        doc_frequencies = np.bincount(self._terms, minlength=len(idf))
        self._is_dense = doc_frequencies > max(DENSE_SHARE * self._size, 1)
        self._dense_row = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), self._size), np.float32)
        dense_mask = self._is_dense.take(self._terms)
        self._dense[
            self._dense_row.take(self._terms[dense_mask]), doc_indices[dense_mask]
        ] = weights[dense_mask]
        self._dense_scores = (
            np.sign(self._dense).T @ self._dense
            if self._size**2 <= PAIRS_AT_ONCE
            else None
        )

        term_order = np.flatnonzero(~dense_mask).take(
            np.argsort(self._terms[~dense_mask], kind="stable")
        )
        self._posted_documents = doc_indices.take(term_order)
        self._posted_weights = weights.take(term_order)
        self._posting_lengths = doc_frequencies * ~self._is_dense
        self._posting_starts = lengths_to_offsets(self._posting_lengths)

    def scores(self, seed_index: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard, using the seed document's terms as the query."""
        terms = self._terms[
            self._term_bounds[seed_index] : self._term_bounds[seed_index + 1]
        ]
        postings = expand_ranges(
            self._posting_starts.take(terms), self._posting_lengths.take(terms)
        )
        scores = np.bincount(
            self._posted_documents.take(postings),
            self._posted_weights.take(postings),
            self._size,
        )
        if self._dense_scores is not None:
            return scores + self._dense_scores[seed_index]
        return scores + self._dense[self._dense_row[terms[self._is_dense[terms]]]].sum(
            axis=0
        )


def _greedy_order(
    index: _InvertedIndex, doc_lengths: list[int], window: int
) -> list[int]:
    """Return the indices of a shard's documents in greedy packing order."""
    used_mask = np.zeros(len(doc_lengths))
    order, doc_index, sequence_offset = [], 0, 0
    for _ in doc_lengths:
        order.append(doc_index)
        if sequence_offset == 0 or sequence_offset + doc_lengths[doc_index] > window:
            scores = index.scores(doc_index) + used_mask
        scores[doc_index] = used_mask[doc_index] = -np.inf
        sequence_offset = (sequence_offset + doc_lengths[doc_index]) % window
        doc_index = int(scores.argmax())
    return order


def _split_at_boundaries(
    documents: pa.Table, dtype: np.dtype, window: int, first_sequence: int
) -> pa.Table:
    """Concatenate documents and split the tokens at every document or sequence boundary."""
    ids, offsets = from_binary_array(documents["ids"].combine_chunks(), dtype)
    boundaries = np.union1d(offsets, np.arange(0, len(ids), window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": to_binary_array(ids.astype("<u4"), boundaries),
            "doc_tokens": documents["n_tokens"].take(doc_indices),
            "sequence_id": first_sequence + starts // window,
            "offset": starts % window,
        }
    )
