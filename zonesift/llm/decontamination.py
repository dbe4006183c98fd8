"""Detect benchmark contamination in a corpus using word-level multi-pattern matching (Wu and Manber, 1994)."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    flatten,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from zonesift.llm import PickleByValue
from zonesift.llm.words import (
    GOLDEN_RATIO_64,
    ROW_BYTES,
    TokenizedTexts,
    build_translation_table,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.operators.sizes import write_and_measure
from zonesift.sources.files import make_scratch_path

# Bytes of benchmark text to index and broadcast per pass. Larger benchmarks need multiple passes over the corpus.
SHARD_BYTES = 8 << 20
# Words per lane. Each corpus slice is split into short lanes scanned in lockstep, so every step is vectorized.
LANE_WORDS = 128

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_ALPHABET = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words are covered by benchmark 13-grams and which benchmark items matched."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute the n-gram overlap between documents and benchmark items ``(item_id, text)``.

    Returns ``(doc_id, n_words, hit_words, item_ids, contaminated)``. Every ``ngram_size``-word n-gram of an item is a
    search pattern; a shorter item is a single pattern. Matching ignores ASCII case and punctuation. ``hit_words`` holds
    the positions of the words covered by any match, and ``item_ids`` holds the matched items, sorted as strings. A
    document is contaminated if at least ``min_overlap_percent`` percent of its words are matched.

    Null and empty texts have no words and never match. Items with a null id still match, but are not listed in
    ``item_ids``. The output has one row per distinct ``(doc_id, text)``, including null ids. Other columns are ignored.
    If the benchmark is empty, no document is contaminated. Texts and items are never truncated.
    """
    sc = documents.sparkSession.sparkContext
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)

    texts = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), col("text").cast("string")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, n_words long, hit_words array<int>, item_ids array<string>"
    shard_results = []
    for shard in range(n_shards):
        in_shard = col("text").isNotNull() & (
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        )
        index = sc.broadcast(
            PickleByValue(_BenchmarkShard(items.where(in_shard).toArrow(), ngram_size))
        )
        matches = texts.mapInArrow(partial(_find_matches, index=index), schema)
        if shard < n_shards - 1:
            # Materialize this pass so its broadcast can be destroyed and no node holds two shard indexes at once.
            matches, _ = write_and_measure(
                matches, make_scratch_path(documents.sparkSession, "overlap")
            )
            index.destroy()
        shard_results.append(matches)

    n_hits = size("hit_words").cast("long")
    return (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            sort_array(array_distinct(flatten(collect_set("hit_words")))).alias(
                "hit_words"
            ),
            sort_array(
                array_distinct(array_compact(flatten(collect_set("item_ids"))))
            ).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (n_hits > 0) & (100 * n_hits >= min_overlap_percent * col("n_words")),
        )
        .drop("text_hash")
    )


class _PatternIndex:
    """Wu-Manber shift table and hash buckets for all patterns of one length, with words encoded as integer ids.

    Each length is indexed separately so that one short item does not reduce the shift distance for all other patterns.
    """

    def __init__(self, ngrams: np.ndarray, item_indices: np.ndarray):
        self.length = ngrams.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._bits = max(12, (8 * len(ngrams)).bit_length())

        # Sort by suffix hash, then prefix hash, so each bucket and each prefix within it is a contiguous range.
        keys = self._bucket_keys(ngrams)
        order = np.lexsort([*ngrams.T, keys])
        ngrams = ngrams[order]
        group_starts = np.flatnonzero(
            np.concatenate([[True], (ngrams[1:] != ngrams[:-1]).any(axis=1)])
        )
        self._patterns = ngrams[group_starts]
        self._keys = keys[order][group_starts]
        self._items = item_indices[order]
        self._item_bounds = np.append(group_starts, len(ngrams))

        # Shift table: how far a window ending in a given block can advance without skipping a possible match.
        self._shifts = np.full(
            1 << self._bits,
            self.length - self._block + 1,
            np.min_scalar_type(self.length),
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._hash(self._patterns[:, end - self._block : end])] = (
                self.length - end
            )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for column in blocks.T:
            hashes = (hashes + column) * GOLDEN_RATIO_64
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _bucket_keys(self, ngrams: np.ndarray) -> np.ndarray:
        return (self._hash(ngrams[:, -self._block :]) << self._bits) | self._hash(
            ngrams[:, : self._block]
        )

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in ``word_ids``."""
        empty = np.zeros(0, np.int64)
        if len(word_ids) < self.length:
            return empty, empty
        ngrams = sliding_window_view(word_ids, self.length)
        positions = np.arange(0, len(ngrams), LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, len(ngrams))
        candidate_positions = []
        while len(positions):
            shifts = self._shifts[self._hash(ngrams[positions, -self._block :])]
            candidate_positions.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]

        positions = np.concatenate(candidate_positions)
        keys = self._bucket_keys(ngrams[positions])
        cursors = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        starts, pattern_ids = [empty], [empty]
        while (is_pending := cursors < bucket_ends).any():
            positions = positions[is_pending]
            cursors = cursors[is_pending]
            bucket_ends = bucket_ends[is_pending]
            is_match = (ngrams[positions] == self._patterns[cursors]).all(axis=1)
            starts.append(positions[is_match])
            pattern_ids.append(cursors[is_match])
            cursors = np.where(is_match, bucket_ends, cursors + 1)
        return np.concatenate(starts), np.concatenate(pattern_ids)

    def items_of(self, pattern_id: int) -> list[int]:
        return self._items[
            self._item_bounds[pattern_id] : self._item_bounds[pattern_id + 1]
        ].tolist()


class _BenchmarkShard:
    """Search index for one benchmark shard. Word ids start at 1; 0 is reserved for out-of-vocabulary words."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].to_pylist()
        words = TokenizedTexts(items["text"].combine_chunks(), _WORD_ALPHABET)
        vocabulary, vocab_indices = words.distinct()
        self.numbers = {
            word: word_id for word_id, word in enumerate(vocabulary.to_pylist(), 1)
        }

        word_ids = (vocab_indices + 1).astype(np.uint32)
        lengths = np.minimum(words.counts, ngram_size)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            ngrams = sliding_window_view(word_ids, length)[
                expand_ranges(words.bounds[item_indices], ngram_counts)
            ]
            self.tables.append(
                _PatternIndex(ngrams, np.repeat(item_indices, ngram_counts))
            )


def _find_matches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    benchmark = index.value
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], _WORD_ALPHABET)
        vocabulary, vocab_indices = words.distinct()
        id_lookup = [
            benchmark.numbers.get(word, 0)
            for word in vocabulary.to_numpy(zero_copy_only=False)
        ]
        word_ids = np.array(id_lookup, np.uint32)[vocab_indices]

        hit_mask = np.zeros(len(word_ids), bool)
        items_by_doc = [set() for _ in range(len(batch))]
        for table in benchmark.tables:
            starts, pattern_ids = table.occurrences(word_ids)
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = starts + table.length <= words.bounds[doc_indices + 1]
            for offset in range(table.length):
                hit_mask[starts[within_doc] + offset] = True
            for doc_index, pattern_id in set(
                zip(doc_indices[within_doc].tolist(), pattern_ids[within_doc].tolist())
            ):
                items_by_doc[doc_index].update(table.items_of(pattern_id))

        positions = np.flatnonzero(hit_mask)
        hits_per_doc = np.diff(np.searchsorted(positions, words.bounds))
        positions -= np.repeat(words.bounds[:-1], hits_per_doc)
        item_ids = [
            [benchmark.item_ids[item] for item in sorted(doc_items)]
            for doc_items in items_by_doc
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": words.counts,
                "hit_words": pa.ListArray.from_arrays(
                    lengths_to_offsets(hits_per_doc), positions.astype(np.int32)
                ),
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            }
        )
