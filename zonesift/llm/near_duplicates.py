"""Near-duplicate clustering using SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find.

Documents whose signatures match on an entire band share an LSH *bucket*, whose minimum id is its *pivot*. Buckets with
the same pivot form a *candidate group*. Candidate pairs are never materialised: a task receives the texts of a
candidate group, compares their full shingle sets, and emits only a spanning forest of the verified links.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from zonesift.llm.words import (
    CASE_FOLDING_TABLE,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    gram_hashes,
    mix,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.operators.components import connected_components
from zonesift.operators.skew import fits_broadcast, skew_join, get_task_count
from zonesift.sources.files import make_scratch_path

SIGNATURE_SLOTS = 128
# Maximum probability that a pair exactly at the threshold shares no band. The widest band within this limit is used.
MISS_PROBABILITY = 1e-6
# A task compares at most two blocks of about this many shingles. Each document also adds a small fixed overhead.
BLOCK_SHINGLES = 1_000_000
DOCUMENT_SHINGLES = 100
LINKS_PER_BATCH = 10_000


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.85 on five-word shingles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, similarity=0.85)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity`` (inclusive).
    Words are split on ASCII whitespace and ASCII case is ignored. ``component_id`` is the minimum id in the connected
    component, and that document is marked ``kept``. Identical sets are detected by two 64-bit hashes; all other links
    are verified on the full sets, regardless of text length. Bucket sizes are not capped.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or empty texts have no shingles and are
    never linked. Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` each produce an output row and
    belong to the same group. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(spark, "near-duplicates")
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.where(col("doc_id").isNotNull())

    signatures = texts.mapInArrow(
        partial(
            _compute_signatures,
            shingle_words=shingle_words,
            band_slots=band_width(similarity),
        ),
        "doc_id long, n_shingles long, set_hash long, bands array<long>",
    )
    signatures.write.parquet(f"{scratch_dir}/signatures")
    signatures = spark.read.schema(signatures.schema).parquet(
        f"{scratch_dir}/signatures"
    )

    # Deduplicate identical shingle sets before bucketing, keeping the minimum doc_id.
    dedup_keys = ["set_hash", "bands_hash"]
    nonempty = signatures.where(col("n_shingles") > 0).withColumn(
        "bands_hash", xxhash64("bands")
    )
    distinct_sets = nonempty.groupBy(*dedup_keys, "n_shingles", "bands").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("count")
    )
    duplicate_sets = (
        distinct_sets.where(col("count") > 1)
        .select(*dedup_keys, "count", col("doc_id").alias("b"))
        .checkpoint()
    )
    duplicates = skew_join(
        nonempty,
        duplicate_sets,
        dedup_keys,
        salt_by="doc_id",
        table_rows=duplicate_sets.count(),
        key_counts=duplicate_sets,
    )
    duplicate_links = duplicates.select(col("doc_id").alias("a"), "b")

    band_entries = distinct_sets.select(
        "doc_id", "n_shingles", "set_hash", explode("bands").alias("band")
    )
    buckets = (
        band_entries.groupBy("band")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("count"))
        .where(col("count") > 1)
        .checkpoint()
    )
    candidates = (
        skew_join(
            band_entries,
            buckets,
            ["band"],
            salt_by="doc_id",
            table_rows=buckets.count(),
            key_counts=buckets,
        )
        .select(
            "pivot",
            "doc_id",
            "set_hash",
            (col("n_shingles") + DOCUMENT_SHINGLES).alias("weight"),
        )
        .distinct()
        .checkpoint()
    )

    # Hash-partition groups that are too large for one task into blocks, replicating the pivot to every block.
    oversized_groups = (
        candidates.groupBy("pivot")
        .agg(ceil(F.sum("weight") / block_shingles).alias("blocks"))
        .where(col("blocks") > 1)
        .checkpoint()
    )
    n_candidates = candidates.count()
    n_oversized = oversized_groups.count()
    candidates = skew_join(
        candidates,
        oversized_groups,
        ["pivot"],
        "left",
        salt_by="doc_id",
        table_rows=n_oversized,
    ).fillna({"blocks": 1})
    block_ids = when(
        col("doc_id") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(pmod(xxhash64("pivot", "doc_id"), "blocks")))
    tiles = transform(block_ids, lambda block_id: xxhash64("pivot", block_id))
    assignments = candidates.select(
        "doc_id", col("doc_id").alias("label"), tiles.alias("tiles")
    )
    links = _verify_candidate_links(
        texts, assignments, n_candidates, shingle_words, threshold
    )
    components = connected_components(duplicate_links.union(links)).checkpoint()

    if n_oversized:
        labelled = (
            candidates.where(col("blocks") > 1)
            .join(
                components.toDF("doc_id", "component").hint("merge"), "doc_id", "left"
            )
            .select(
                "pivot",
                "doc_id",
                "set_hash",
                "weight",
                coalesce("component", "doc_id").alias("label"),
            )
            .checkpoint()
        )
        remaining_candidates = _prune_candidates(
            labelled, texts, shingle_words, threshold
        ).checkpoint()
        assignments = _tiles_across_blocks(
            remaining_candidates, block_shingles
        ).checkpoint()
        links = _verify_candidate_links(
            texts, assignments, assignments.count(), shingle_words, threshold
        ).checkpoint()
        if not links.isEmpty():
            components = connected_components(
                components.toDF("a", "b").union(links)
            ).checkpoint()

    min_ids = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("count")
    )
    n_linked = components.count()
    node_min_ids = skew_join(
        components,
        min_ids,
        ["component"],
        salt_by="node",
        table_rows=n_linked,
        key_counts=min_ids,
    )
    return (
        signatures.join(
            node_min_ids.withColumnRenamed("node", "doc_id").hint("merge"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _verify_candidate_links(
    texts: DataFrame,
    assignments: DataFrame,
    n_assignments: int,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Given ``(doc_id, label, tiles)``, return links ``(a, b)`` between labels of similar documents sharing a tile."""
    spark = texts.sparkSession
    assignments = (
        broadcast(assignments)
        if fits_broadcast(spark, n_assignments)
        else assignments.hint("merge")
    )
    return (
        texts.join(assignments, "doc_id")
        .select(explode("tiles").alias("tile"), "label", "text")
        .repartition(get_task_count(spark), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, shingle_words=shingle_words, threshold=threshold),
            "a long, b long",
        )
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Keep candidates from oversized groups that share enough shingles with other labels to reach the threshold.

    Only links between different components still matter, so this pruning is lossless. It eliminates groups of unrelated
    documents that only share boilerplate or a template, even if each has near-duplicates of its own.
    """
    labels = candidates.select("doc_id", "label").distinct()
    labels = (
        broadcast(labels)
        if fits_broadcast(texts.sparkSession, candidates.count())
        else labels.hint("merge")
    )
    shingles = texts.join(labels, "doc_id").mapInArrow(
        partial(_explode_shingles, shingle_words=shingle_words),
        "label long, set_hash long, shingle long",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            (F.min("label") != F.max("label")).alias("in_several"),
        )
        .where(col("in_several"))
        .select("shingle", "count")
        .checkpoint()
    )
    shared_occurrences = skew_join(
        shingles,
        shared_shingles.drop("count"),
        ["shingle"],
        salt_by="set_hash",
        table_rows=shared_shingles.count(),
        key_counts=shared_shingles,
    )
    shared_counts = shared_occurrences.groupBy("set_hash").agg(
        count("*").alias("shared")
    )
    can_reach_threshold = (
        col("shared") * threshold.denominator
        >= (col("weight") - DOCUMENT_SHINGLES) * threshold.numerator
    )
    return (
        candidates.join(shared_counts.hint("merge"), "set_hash")
        .where(can_reach_threshold)
        .select("pivot", "doc_id", "weight", "label")
    )


def _tiles_across_blocks(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``(doc_id, label, tiles)`` such that every unconnected pair in an oversized group shares a tile.

    The per-block pass has merged most of a group into one component, which needs no further internal comparisons.
    Tiles form a grid: documents outside the largest component are hashed to rows, and all documents to columns.
    """
    grids = (
        labelled.groupBy("pivot", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("rows"),
            ceil(F.sum("weight") / block_shingles).alias("columns"),
        )
        .where(col("rows") > 0)
        .checkpoint()
    )
    grid_row, grid_column = (
        pmod(xxhash64("doc_id"), size_col) for size_col in ("rows", "columns")
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: xxhash64("pivot", i, grid_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda i: xxhash64("pivot", grid_row, i)
    )
    tiles = when(col("label") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    with_grid = skew_join(
        labelled, grids, ["pivot"], salt_by="doc_id", table_rows=grids.count()
    )
    # Emit one tile per row so that the row count bounds the table size.
    return with_grid.withColumn("tile", explode(tiles)).select(
        "doc_id", "label", array("tile").alias("tiles")
    )


def band_width(similarity: float) -> int:
    """Return the number of signature slots per LSH band."""
    widths = range(1, SIGNATURE_SLOTS + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - similarity**width) ** (SIGNATURE_SLOTS // width) <= MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = TokenizedTexts(texts, CASE_FOLDING_TABLE)
    word_hashes = words.hashes()
    shingle_hashes = gram_hashes(word_hashes, shingle_words)
    sets = []
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        if n_words < shingle_words:
            sets.append(
                gram_hashes(word_hashes[start : start + n_words], max(n_words, 1))
            )
        else:
            sorted_hashes = np.sort(
                shingle_hashes[start : start + n_words - shingle_words + 1]
            )
            is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
            sets.append(
                np.delete(sorted_hashes, is_duplicate.nonzero())
                if is_duplicate.any()
                else sorted_hashes
            )
    return sets


def super_min_hash(
    sets: list[np.ndarray], n_slots: int = SIGNATURE_SLOTS
) -> np.ndarray:
    """Compute a signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the slot of rank ``j`` a fixed-point value in
    ``[j, j + 1)``; each slot keeps the minimum. An element ranks only one slot first, so the minima are spread over the
    elements more evenly than with independent hashes. A set is finished once all its slots are filled, since later
    ranks cannot produce a smaller value.
    """
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), n_slots), empty_slot)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    for rank in range(n_slots):
        random_bits = mix(
            elements + np.uint64((rank + 1) * int(GOLDEN_RATIO_64) % 2**64)
        )
        swap_indices = rank + ((random_bits & 0xFFFFFF) * (n_slots - rank) >> 24).view(
            np.int64
        )
        if rank:
            # One step of each element's Fisher-Yates shuffle.
            target_slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        else:
            target_slots = swap_indices
        np.minimum.at(
            signatures.ravel(),
            set_indices * n_slots + target_slots,
            random_bits >> 24 | rank << 40,
        )

        active = np.flatnonzero((signatures.max(axis=1) == empty_slot)[set_indices])
        if not len(active):
            break
        elements = elements[active]
        set_indices = set_indices[active]
        if rank:
            offsets = offsets[active]
        else:
            # Large sets finish in the first pass, so allocate permutations only for the elements of small sets.
            offsets = np.arange(len(active)) * n_slots
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
            )
            permutations[offsets + swap_indices[active]] = 0
    return signatures


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
    ).view(np.int64)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    n_bands = SIGNATURE_SLOTS // band_slots
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        signatures = super_min_hash(sets)
        bands = np.arange(n_bands, dtype=np.uint64)
        for slot in range(band_slots):
            bands = mix(
                bands * GOLDEN_RATIO_64
                + signatures[:, slot : n_bands * band_slots : band_slots]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_hash": _hash_shingle_sets(sets),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * n_bands, bands.ravel().view(np.int64)
                ),
            }
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        set_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )
        yield pa.record_batch(
            {
                "label": batch["label"].take(set_indices),
                "set_hash": _hash_shingle_sets(sets)[set_indices],
                "shingle": np.concatenate(sets).view(np.int64),
            }
        )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a link from each non-root label to its group's root, per tile. The partition must be sorted by tile."""
    rows = (
        (tile.as_py(), label.as_py(), shingles)
        for batch in slice_batches(batches)
        for tile, label, shingles in zip(
            batch["tile"], batch["label"], shingle_sets(batch["text"], shingle_words)
        )
        if len(shingles)
    )

    def iter_spanning_links() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(rows, key=lambda row: row[0]):
            # Deduplicate so that repeated rows are held in memory only once.
            unique_sets = {
                (label, xxhash.xxh3_128_digest(shingles)): shingles
                for _, label, shingles in tile_rows
            }
            labels = [label for label, _ in unique_sets]
            roots = _find_group_roots(labels, list(unique_sets.values()), threshold)
            yield from {
                (label, root) for label, root in zip(labels, roots) if label != root
            }

    for links in batched(iter_spanning_links(), LINKS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(links, pa.struct({"a": pa.int64(), "b": pa.int64()}))
        )


def _find_group_roots(
    labels: list[int], sets: list[np.ndarray], threshold: Fraction
) -> list[int]:
    """Return the union-find root of each label in a tile, merging labels whose sets meet the similarity threshold.

    Each set is delta-encoded as its symmetric difference from the *consensus*, the shingles found in most of the tile's
    sets. This preserves pairwise distances and reduces near-duplicates to a few differing shingles.
    """
    set_sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, doc_frequencies = np.unique(
        np.concatenate(sets), return_counts=True
    )
    consensus = unique_shingles[2 * doc_frequencies > len(sets)]
    diffs = [np.setxor1d(shingles, consensus, assume_unique=True) for shingles in sets]
    diff_sizes = np.array([len(diff) for diff in diffs])

    # Build an inverted index from each differing shingle to its sets. A set scans only the postings after its own.
    all_diffs = np.concatenate(diffs)
    offsets = lengths_to_offsets(diff_sizes)
    order = np.argsort(all_diffs, kind="stable")
    postings = np.repeat(np.arange(len(sets)), diff_sizes)[order]
    sorted_diffs = all_diffs[order]
    scan_starts = np.empty_like(order)
    scan_lengths = np.empty_like(order)
    scan_starts[order] = np.arange(1, len(order) + 1)
    scan_lengths[order] = np.searchsorted(
        sorted_diffs, sorted_diffs, "right"
    ) - np.arange(1, len(order) + 1)

    roots = np.array(labels)
    for i in range(len(sets) - 1):
        remaining = slice(i + 1, None)
        is_unconnected = roots[remaining] != roots[i]
        if not is_unconnected.any():
            break
        diff_slice = slice(offsets[i], offsets[i + 1])
        diff_overlaps = np.bincount(
            postings[expand_ranges(scan_starts[diff_slice], scan_lengths[diff_slice])],
            minlength=len(sets),
        )[remaining]
        distances = diff_sizes[i] + diff_sizes[remaining] - 2 * diff_overlaps
        size_sums = set_sizes[i] + set_sizes[remaining]
        # The intersection size is (size_sums - distances) / 2 and the union size is (size_sums + distances) / 2.
        should_merge = is_unconnected & (
            (size_sums - distances) * threshold.denominator
            >= (size_sums + distances) * threshold.numerator
        )
        if should_merge.any():
            roots_to_merge = np.append(roots[remaining][should_merge], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots.tolist()
