"""Exact substring deduplication: remove passages that occur more than once in a corpus, using seed-and-extend.

A *window* is a span of ``min_words`` words, identified by the position of its first word. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each window as its *anchor*. Identical windows
select identical anchors, so only windows that share an anchor are duplicate candidates.

Each occurrence of an anchor is extended against one reference occurrence, the *pivot*, to avoid all-pairs comparison.
Identical windows that do not match the pivot diverge from it at the same word, so that word is added to their anchor
and they are extended again against a new pivot. Hashes only group candidates; every match is verified word by word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
)

from zonesift.llm.words import (
    CASE_SENSITIVE_TABLE,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    gram_hashes,
    mix,
    expand_ranges,
    slice_batches,
)
from zonesift.operators import skew
from zonesift.sources.files import overriding, make_scratch_path

# Longer anchors give fewer chance matches, but more of them are needed: about 2 per (window - anchor + 2) words.
ANCHOR_WORDS = 8
# Approximate limit on the bytes a task buffers for one anchor. Larger groups are processed in chunks.
GROUP_BYTES = 8 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words in repeats of 35+ words, and remaining text's SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = remove_repeats(documents, min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove repeated passages from each document and return ``(doc_id, n_words, n_removed, repeats, text)``.

    A passage is repeated if it has at least ``min_words`` words and also starts at another position in any document,
    including its own. Every occurrence is removed. ``repeats`` lists the maximal removed spans as word positions
    ``start`` and exclusive ``end``, and ``text`` joins the remaining words with single spaces. Words are split on ASCII
    whitespace and compared without normalization.

    Null text has no words. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
    keeping the lexicographically greatest text. Text is never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(spark, "repeats")
    corpus = (
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        .where(col("doc_id").isNotNull())
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    anchors = (
        corpus.mapInArrow(
            partial(_anchors, min_words=min_words), "anchor long, doc_id long"
        )
        .groupBy("anchor")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("count"))
    )
    # Join each anchor back to its lowest doc_id only. Any other document can infer that the anchor is shared, so hot
    # anchors only need to be counted and do not skew the join.
    first_seen = (
        anchors.select("anchor", "doc_id", (col("count") > 1).alias("shared"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list(when(~col("shared"), col("anchor"))).alias("lone_anchors"),
            collect_list(when(col("shared"), col("anchor"))).alias("pivot_anchors"),
        )
    )
    seeds = corpus.join(first_seen.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_seeds, min_words=min_words),
        "anchor long, is_pivot boolean, doc_id long, start int, lead int, context binary",
    )

    # One pass resolves every anchor group that fits in a task. Only unresolved seeds from split groups need another.
    pass_paths = []
    for pass_idx in count():
        extended = _partition_seeds_by_anchor(seeds, anchors).mapInArrow(
            partial(_extend_seeds, min_words=min_words, group_bytes=GROUP_BYTES),
            "doc_id long, start int, last int, anchor long, lead int, context binary",
        )
        pass_paths.append(f"{scratch_dir}/{pass_idx}")
        pending = Observation()
        with overriding(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            extended.observe(pending, F.count("context").alias("seeds")).write.parquet(
                pass_paths[-1], compression="zstd"
            )
        if not pending.get["seeds"]:
            break
        seeds, anchors = _assign_pivots(
            spark.read.schema(extended.schema).parquet(pass_paths[-1]).dropna()
        )

    matches = (
        spark.read.schema(extended.schema)
        .parquet(*pass_paths)
        .where(col("anchor").isNull())
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "last")).alias("matches"))
    )
    return corpus.join(matches.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, min_words=min_words),
        "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string",
    )


def _find_hot_anchors(anchors: DataFrame) -> DataFrame:
    """Return the most frequent anchors, capped for broadcast. Ordering by all columns lets Spark reuse the shuffle."""
    frequent = anchors.where(col("count") > skew.ROWS_PER_SALT)
    return broadcast(
        frequent.orderBy(desc("count"), *anchors.columns).limit(skew.SALTED_KEYS)
    )


def _partition_seeds_by_anchor(seeds: DataFrame, anchors: DataFrame) -> DataFrame:
    """Partition and sort seeds by anchor, pivot first. Salt hot anchors and replicate their pivot to every salt."""
    max_salts = skew.SALTS_PER_TASK * skew.get_task_count(seeds.sparkSession)
    n_salts = least(
        ceil(coalesce("count", lit(1)) / skew.ROWS_PER_SALT), lit(max_salts)
    ).cast("int")
    row_salt = array(pmod(F.hash("doc_id", "start"), n_salts))
    return (
        seeds.join(
            _find_hot_anchors(anchors).select("anchor", "count"), "anchor", "left"
        )
        .withColumn(
            "salt",
            explode(
                when(col("is_pivot"), sequence(lit(0), n_salts - 1)).otherwise(row_salt)
            ),
        )
        .select(
            "anchor",
            "salt",
            "is_pivot",
            (n_salts > 1).alias("is_split"),
            "doc_id",
            "start",
            "lead",
            "context",
        )
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt", desc("is_pivot"))
    )


def _assign_pivots(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark the first unresolved seed of each hot anchor as its pivot, and return the seeds and per-anchor counts."""
    location = struct("doc_id", "start")
    anchors = seeds.groupBy("anchor").agg(
        F.min(location).alias("pivot"), F.count("*").alias("count")
    )
    marked = seeds.join(_find_hot_anchors(anchors), "anchor", "left").withColumn(
        "is_pivot", location.eqNullSafe(col("pivot"))
    )
    return marked.drop("pivot", "count"), anchors


class _Anchors(NamedTuple):
    """Anchors in a batch: the hash, text index, word position, and first and last window that selected each one."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def _winnow(words: TokenizedTexts, min_words: int) -> _Anchors:
    anchor_words = min(ANCHOR_WORDS, min_words)
    ngrams = gram_hashes(words.hashes(), anchor_words)
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
    rolling_min = (ngrams << 32) | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step

    windows = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    selected = (rolling_min[windows] & 0xFFFFFFFF).view(np.int64)
    bounds = np.flatnonzero(np.diff(selected, prepend=-1, append=-2))
    positions = selected[bounds[:-1]]
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    return _Anchors(
        ngrams[positions].view(np.int64),
        text_idx,
        positions,
        windows[bounds[:-1]],
        windows[bounds[1:] - 1],
    )


def _anchors(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        anchors = _winnow(
            TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE), min_words
        )
        yield pa.record_batch(
            {"anchor": anchors.hashes, "doc_id": batch["doc_id"].take(anchors.texts)}
        )


def _seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one seed per occurrence of a shared anchor, with a ``context`` spanning all windows that selected it.

    The context begins at word ``start`` of the document, ``lead`` words before the anchor.
    """
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE)
        anchors = _winnow(words, min_words)
        is_shared = ~np.isin(anchors.hashes, batch["lone_anchors"].flatten().to_numpy())
        hashes, text_idx, positions, first_windows, last_windows = (
            values[is_shared] for values in anchors
        )
        doc_ids = batch["doc_id"].to_numpy()[text_idx]

        pivot_candidates = np.flatnonzero(
            np.isin(hashes, batch["pivot_anchors"].flatten().to_numpy())
        )
        pivot_candidates = pivot_candidates[
            np.argsort(doc_ids[pivot_candidates], kind="stable")
        ]
        is_pivot = np.zeros(len(hashes), bool)
        is_pivot[
            pivot_candidates[np.unique(hashes[pivot_candidates], return_index=True)[1]]
        ] = True

        text_bytes, byte_offsets = words.spelled()
        spans = zip(
            byte_offsets[first_windows].tolist(),
            byte_offsets[last_windows + min_words].tolist(),
        )
        yield pa.record_batch(
            {
                "anchor": hashes,
                "is_pivot": is_pivot,
                "doc_id": doc_ids,
                "start": (first_windows - words.bounds[text_idx]).astype(np.int32),
                "lead": (positions - first_windows).astype(np.int32),
                "context": pa.array(
                    [text_bytes[start : end - 1] for start, end in spans], pa.binary()
                ),
            }
        )


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_first)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted seeds on group boundaries. Split oversized groups into chunks that each start with the pivot."""
    buffered = []
    for batch in slice_batches(batches, "context"):
        seeds = pa.concat_batches([*buffered, batch])
        last_group_start = _group_starts(
            seeds["anchor"].to_numpy(), seeds["salt"].to_numpy()
        )[-1]
        if last_group_start:
            yield seeds.slice(0, last_group_start)
        seeds = seeds.slice(last_group_start)
        if seeds.nbytes > group_bytes:
            seeds = seeds.set_column(
                seeds.column_names.index("is_split"),
                seeds.field("is_split"),
                [True] * len(seeds),
            )
            yield seeds
            seeds = seeds.slice(0, 1)
        buffered = [seeds]
    yield from buffered


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield window ranges from ``start`` to ``last``. The anchor is null for matches and set for unresolved ranges."""
    for seeds in _rebatch_by_group(batches, group_bytes):
        contexts = _SeedContexts(seeds, min_words)
        starts = _group_starts(seeds["anchor"].to_numpy(), seeds["salt"].to_numpy())
        is_split = (
            seeds["is_split"]
            .to_numpy(zero_copy_only=False)[starts]
            .repeat(np.diff(starts, append=len(seeds)))
        )
        matched, unmatched = contexts.extend(contexts.windows, starts)
        yield contexts.rows(unmatched.take(is_split[unmatched.seed]), as_seeds=True)

        all_matches = [matched]
        unmatched = unmatched.take(~is_split[unmatched.seed])
        while len(unmatched.seed):
            unmatched = unmatched.take(np.argsort(unmatched.anchor))
            matched, unmatched = contexts.extend(
                unmatched, _group_starts(unmatched.anchor)
            )
            all_matches.append(matched)
        yield contexts.rows(_Windows.joined(*all_matches), as_seeds=False)


class _Windows(NamedTuple):
    """Window ranges: the seed index, the anchor, and the first and last window start relative to the seed."""

    seed: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def joined(cls, *parts: "_Windows") -> "_Windows":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(*(values[selection] for values in self))


class _SeedContexts:
    """Seed contexts encoded as collision-free token IDs. Duplicate contexts are tokenized only once."""

    def __init__(self, seeds: pa.RecordBatch, min_words: int):
        contexts = seeds["context"].dictionary_encode()
        words = TokenizedTexts(contexts.dictionary, CASE_SENSITIVE_TABLE)
        context_idx = contexts.indices.to_numpy()
        leads = seeds["lead"].to_numpy().astype(np.int64)
        self._min_words = min_words
        self._doc_ids = seeds["doc_id"]
        self._in_document = seeds["start"].to_numpy() + leads
        self._in_words = words.bounds[context_idx] + leads
        self._words = words
        self._hashes = words.hashes()
        self._ids = words.distinct()[1]
        last_windows = words.counts[context_idx] - leads - min_words
        self.windows = _Windows(
            np.arange(len(seeds)), seeds["anchor"].to_numpy(), -leads, last_windows
        )

    def extend(
        self, windows: _Windows, starts: np.ndarray
    ) -> tuple[_Windows, _Windows]:
        """Extend each range in both directions against its group's pivot. ``starts`` holds the pivot indices.

        Return the matched windows of both candidates and pivots, and the unmatched windows with extended anchors.
        """
        pivot_idx = starts.repeat(np.diff(starts, append=len(windows.seed)) - 1)
        candidate = windows.take(np.delete(np.arange(len(windows.seed)), starts))
        pivot = windows.take(pivot_idx)
        candidate_pos = self._in_words[candidate.seed]
        pivot_pos = self._in_words[pivot.seed]
        first = -self._equal_words(
            candidate_pos - 1,
            pivot_pos - 1,
            -1,
            -np.maximum(candidate.first, pivot.first),
        )
        end = self._equal_words(
            candidate_pos,
            pivot_pos,
            1,
            np.minimum(candidate.last, pivot.last) + self._min_words,
        )
        last = end - self._min_words

        hits = np.flatnonzero(first <= last)
        # Deduplicate pivot ranges, since many candidates can match the same one.
        unique_hits = hits[
            np.unique(
                ((pivot_idx * self._min_words - first) * self._min_words - last)[hits],
                True,
            )[1]
        ]
        matched = (
            side._replace(first=first, last=last).take(idx)
            for side, idx in ((candidate, hits), (pivot, unique_hits))
        )
        before = self._lengthened(
            candidate._replace(last=np.minimum(candidate.last, first - 1)), first - 1
        )
        after = self._lengthened(
            candidate._replace(first=np.maximum(first, last + 1)), end
        )
        return _Windows.joined(*matched), _Windows.joined(before, after)

    def rows(self, windows: _Windows, as_seeds: bool) -> pa.RecordBatch:
        """Convert ranges to rows with document positions. Anchor, lead and context are null unless ``as_seeds``."""
        seed, anchor, first, last = windows
        seed_cols = (
            pa.nulls(len(seed), pa.int64()),
            pa.nulls(len(seed), pa.int32()),
            pa.nulls(len(seed), pa.binary()),
        )
        if as_seeds:
            words = self._words
            last_word = self._in_words[seed] + last + self._min_words - 1
            spans = zip(
                words.starts[self._in_words[seed] + first],
                words.starts[last_word] + words.lengths[last_word],
            )
            contexts = pa.array(
                [words.data[start:end].tobytes() for start, end in spans], pa.binary()
            )
            seed_cols = anchor, (-first).astype(np.int32), contexts
        position_cols = (
            (self._in_document[seed] + offset).astype(np.int32)
            for offset in (first, last)
        )
        names = ["doc_id", "start", "last", "anchor", "lead", "context"]
        return pa.record_batch(
            [self._doc_ids.take(seed), *position_cols, *seed_cols], names
        )

    def _equal_words(
        self, left_pos: np.ndarray, right_pos: np.ndarray, step: int, limits: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of positions in direction ``step``, up to ``limits``."""
        lengths = limits.copy()
        to_compare = np.flatnonzero(left_pos != right_pos)
        offsets = step * np.arange(self._min_words)
        left, right = (
            self._ids.take(pos[to_compare, None] + offsets, mode="clip")
            for pos in (left_pos, right_pos)
        )
        lengths[to_compare] = np.minimum(
            limits[to_compare],
            np.logical_and.accumulate(left == right, axis=1).sum(axis=1),
        )
        return lengths

    def _lengthened(self, windows: _Windows, offsets: np.ndarray) -> _Windows:
        """Drop empty ranges and rekey the rest by a hash of the anchor, the offset and the word at that offset."""
        is_nonempty = windows.first <= windows.last
        windows = windows.take(is_nonempty)
        offsets = offsets[is_nonempty]
        base_hash = mix(
            windows.anchor.view(np.uint64) + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        return windows._replace(
            anchor=mix(
                base_hash ^ self._hashes[self._in_words[windows.seed] + offsets]
            ).view(np.int64)
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows into maximal spans and remove them from the text."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE)
        matches = batch["matches"]
        firsts, lasts = (
            matches.flatten().field(name).to_numpy() for name in ("start", "last")
        )
        is_repeated = np.zeros(words.bounds[-1], bool)
        is_repeated[
            expand_ranges(
                firsts + words.bounds[matches.value_parent_indices()],
                lasts - firsts + 1,
            )
        ] = True

        windows = np.flatnonzero(is_repeated)
        text_idx = np.searchsorted(words.bounds, windows, "right") - 1
        is_boundary = (np.diff(text_idx, prepend=-1, append=-2) != 0) | (
            np.diff(windows, prepend=0, append=0) > min_words
        )
        bounds = np.flatnonzero(is_boundary)
        repeats = [[] for _ in range(len(batch))]
        for row, start, end in zip(
            text_idx[bounds[:-1]],
            windows[bounds[:-1]],
            windows[bounds[1:] - 1] + min_words,
        ):
            repeats[row].append(
                (int(start - words.bounds[row]), int(end - words.bounds[row]))
            )

        text_bytes, byte_offsets = words.spelled()
        cleaned_texts = []
        for base, n_words, spans in zip(
            words.bounds.tolist(), words.counts.tolist(), repeats
        ):
            splits = [
                byte_offsets[base + pos]
                for pos in (0, *(pos for span in spans for pos in span), n_words)
            ]
            cleaned_texts.append(
                b"".join(
                    text_bytes[start:end]
                    for start, end in zip(splits[0::2], splits[1::2])
                )[:-1]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in repeats
                ],
                "repeats": pa.array(
                    repeats,
                    pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
                ),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )
