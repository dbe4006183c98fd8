"""A bag-of-subwords toxicity classifier (Joulin et al., "Bag of tricks for efficient text classification", 2017).

Each text is represented by the mean embedding of its words and their character n-grams, which feeds a linear softmax
layer. A misspelled insult is out of vocabulary, but it shares most of its n-grams with a word seen in training.

Subwords far outnumber labeled texts and most are rare, which would cause overfitting. Only subwords whose frequency
differs significantly between the labels get an embedding, with no cap on their number; the rest are fixed at zero.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from zonesift.llm.words import (
    GOLDEN_RATIO_64,
    SPACE,
    TokenizedTexts,
    build_translation_table,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.sources.files import ensure_checkpoint_dir

# Maximum number of documents sampled per label for training.
SAMPLE_PER_LABEL = 10_000

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 21
# Feature selection: a bucket's embedding is fixed at zero unless the bucket is at least twice as frequent under one
# label as under the other and its G-test statistic is significant at p = 0.001.
LEAST_RATIO, LEAST_EVIDENCE = 2, 10.83
DIMENSION = 8
ITERATIONS = 100
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
# Only a few in every thousand subwords of a text are informative, so embeddings are scaled up by this factor.
EMBEDDING_SCALE = 100
# Smooth each mean with this many zero vectors so that a single n-gram does not flag a very short text as toxic.
PADDING_SUBWORDS = 500
SLICE_BYTES = 1 << 18

# Symbols commonly substituted for letters are not treated as word separators.
_WORD_TRANSLATION_TABLE = build_translation_table(
    string.whitespace + "".join(sorted(set(string.punctuation) - set("@$*"))),
    fold_case=True,
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)`` for every document, holding out 20% of the ids from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_classifier(documents, labels.where(~is_held_out))
    scored = documents.select(
        "doc_id",
        coalesce(is_held_out, lit(True)).alias("held_out"),
        predict_toxicity(model, col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


class _SubwordMatrix(NamedTuple):
    """A sparse COO matrix of relative subword frequencies (``shares``), indexed by ``texts`` (rows) and ``columns``."""

    n_texts: int
    texts: np.ndarray
    columns: np.ndarray
    shares: np.ndarray


@dataclass
class ToxicityClassifier:
    """Embeddings for the selected subword ``buckets``, and a softmax that classifies their mean as clean or toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: _SubwordMatrix) -> np.ndarray:
        """Return class probabilities for each text. Both layers are linear, so projection can precede averaging."""
        projected = EMBEDDING_SCALE * self.embeddings @ self.weights
        terms = features.shares * projected.T.take(features.columns, axis=1)
        logits = (
            np.column_stack(
                [
                    np.bincount(features.texts, label_terms, features.n_texts)
                    for label_terms in terms
                ]
            )
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_classifier(
    documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL
) -> ToxicityClassifier:
    """Fit a classifier to documents ``(doc_id, text)`` and their labels ``(doc_id, toxic)``; other columns are ignored.

    Trains on the full text of up to ``per_label`` documents per label, sampled by a hash of the id. Executors reduce
    each text to its frequencies in the selected buckets, so the sample size and bucket count bound what is collected.

    Rows with a null id, text or label are ignored. An id with multiple labels is toxic if any of them is, and documents
    are deduplicated by id, keeping the lexicographically greatest text. If the training set is empty or has only one
    class, every text gets the same score, which is below 0.5 unless there are toxic examples.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    doc_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") != 0).alias("toxic"))
    )
    sample_key = xxhash64("doc_id")
    toxic_sample, clean_sample = (
        doc_labels.where(col("toxic") == label).orderBy(sample_key).limit(per_label)
        for label in (True, False)
    )
    examples = (
        documents.select("doc_id", col("text").cast("string"))
        .where(col("text").isNotNull())
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .checkpoint()
    )
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()

    # G-test on the 2x2 contingency table of label vs. bucket presence, computed from its cells, margins and total.
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    total = lit(n_toxic + n_clean)
    cells = [in_toxic, in_clean, n_toxic - in_toxic, n_clean - in_clean, total]
    margins = [
        in_toxic + in_clean,
        total - in_toxic - in_clean,
        lit(n_toxic),
        lit(n_clean),
    ]
    cell_term, margin_term = (
        sum(n * log(greatest(n, lit(1))) for n in counts) for counts in (cells, margins)
    )
    rates = in_toxic * n_clean, in_clean * n_toxic
    selected_buckets = (
        examples.mapInArrow(
            _count_document_frequencies, "bucket long, in_clean int, in_toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum(in_clean).alias("in_clean"), F.sum(in_toxic).alias("in_toxic"))
        .where(
            (2 * (cell_term - margin_term) >= LEAST_EVIDENCE)
            & (greatest(*rates) >= LEAST_RATIO * least(*rates))
        )
    )
    buckets = np.sort(selected_buckets.toArrow()["bucket"].to_numpy())

    featurized = examples.withColumn("draw", sample_key).mapInArrow(
        partial(_extract_features, buckets=buckets),
        "draw long, toxic boolean, columns array<int>, shares array<float>",
    )
    # Sort deterministically so that the model does not depend on how the rows were partitioned.
    sample = featurized.toArrow().sort_by("draw")
    columns = sample["columns"].combine_chunks()
    frequencies = sample["shares"].combine_chunks()
    coo_arrays = (
        columns.value_parent_indices(),
        columns.flatten(),
        frequencies.flatten(),
    )
    features = _SubwordMatrix(
        len(sample), *(values.to_numpy() for values in coo_arrays)
    )
    return _fit(buckets, features, sample["toxic"].to_numpy().astype(int))


def predict_toxicity(model: ToxicityClassifier, text: Column) -> Column:
    """Return the probability that a text is toxic, scoring the full text regardless of length.

    A null or empty text has no subwords, so its score is the softmax of the bias. Identical texts get identical scores.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        column_lookup = _build_column_lookup(model.buckets)
        batches = slice_batches([pa.record_batch({"text": texts})], size=SLICE_BYTES)
        scores = [
            model.probabilities(_build_subword_matrix(batch["text"], column_lookup))[
                :, 1
            ]
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score_texts(text.cast("string"))


def _build_column_lookup(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or to -1 if it is absent."""
    column_lookup = np.full(1 << BUCKET_BITS, -1, np.int32)
    column_lookup[buckets] = np.arange(len(buckets))
    return column_lookup


def _build_subword_matrix(
    texts: pa.Array, column_lookup: np.ndarray | None = None
) -> _SubwordMatrix:
    """Build a subword frequency matrix with one column per bucket, or per selected bucket given ``column_lookup``."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    words = TokenizedTexts(
        pa.array(
            [text.decode(errors="replace").lower() for text in raw_texts], pa.string()
        ),
        _WORD_TRANSLATION_TABLE,
    )
    vocabulary, word_ids = words.distinct()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)

    # Extract n-grams once per distinct word. Spaces mark word boundaries: an n-gram may include but not cross them.
    word_hashes = np.zeros(len(vocabulary), np.uint64)
    word_hashes[word_ids] = words.hashes()
    subword_hashes = [word_hashes]
    parent_word_ids = [np.arange(len(vocabulary))]
    vocabulary_text = " " + from_binary_array(vocabulary, "u1")[0].tobytes().decode()
    code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_word_ids = np.cumsum(code_points == SPACE) - 1
    ngram_hashes = (
        code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]
    ) * GOLDEN_RATIO_64
    is_within_word = np.ones(len(ngram_hashes), bool)
    for size in range(3, LONGEST_GRAM + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO_64
        is_within_word = is_within_word[:-1] & (code_points[size - 2 : -1] != SPACE)
        if size >= SHORTEST_GRAM:
            starts = np.flatnonzero(is_within_word)
            subword_hashes.append(ngram_hashes.take(starts))
            parent_word_ids.append(char_word_ids.take(starts))
    columns = (np.concatenate(subword_hashes) >> 64 - BUCKET_BITS).view(np.int64)
    parent_word_ids = np.concatenate(parent_word_ids)
    padded_lengths = PADDING_SUBWORDS + np.bincount(
        text_indices, np.bincount(parent_word_ids).take(word_ids), len(texts)
    )

    if column_lookup is not None:
        selected = np.flatnonzero(column_lookup.take(columns) >= 0)
        columns = column_lookup.take(columns.take(selected))
        parent_word_ids = parent_word_ids.take(selected)
    subwords_per_word = np.bincount(parent_word_ids, minlength=len(vocabulary))
    columns_by_word = columns.take(np.argsort(parent_word_ids, kind="stable"))
    occurrence_columns = columns_by_word.take(
        expand_ranges(
            lengths_to_offsets(subwords_per_word).take(word_ids),
            subwords_per_word.take(word_ids),
        )
    )
    packed_keys, counts = np.unique(
        np.repeat(text_indices << BUCKET_BITS, subwords_per_word.take(word_ids))
        | occurrence_columns,
        return_counts=True,
    )
    rows = packed_keys >> BUCKET_BITS
    return _SubwordMatrix(
        len(texts),
        rows,
        packed_keys % (1 << BUCKET_BITS),
        counts / padded_lengths.take(rows),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in slice_batches(batches, size=SLICE_BYTES):
        features = _build_subword_matrix(batch["text"])
        labels = batch["toxic"].cast(pa.int64()).to_numpy().take(features.texts)
        np.add.at(counts.ravel(), labels << BUCKET_BITS | features.columns, np.int32(1))
    buckets = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {
            "bucket": buckets,
            "in_clean": counts[0, buckets],
            "in_toxic": counts[1, buckets],
        }
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    column_lookup = _build_column_lookup(buckets)
    for batch in slice_batches(batches, size=SLICE_BYTES):
        features = _build_subword_matrix(batch["text"], column_lookup)
        offsets = np.searchsorted(features.texts, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "columns": pa.ListArray.from_arrays(
                    offsets, features.columns.astype(np.int32)
                ),
                "shares": pa.ListArray.from_arrays(
                    offsets, features.shares.astype(np.float32)
                ),
            }
        )


def _fit(
    buckets: np.ndarray, features: _SubwordMatrix, labels: np.ndarray
) -> ToxicityClassifier:
    """Jointly train the embeddings and the softmax layer with full-batch Adam on the cross-entropy loss."""
    model = ToxicityClassifier(
        buckets,
        embeddings=np.zeros((len(buckets), DIMENSION)),
        weights=np.random.default_rng(0).normal(size=(DIMENSION, 2)) / DIMENSION,
        bias=np.log([len(labels) - labels.sum() + 1.5, labels.sum() + 1]),
    )
    if not len(buckets):
        return model

    parameters = model.embeddings, model.weights, model.bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for iteration in range(1, ITERATIONS + 1):
        errors = (model.probabilities(features) - np.eye(2)[labels]) / len(labels)
        error_sums = [
            np.bincount(
                features.columns,
                features.shares * label_errors.take(features.texts),
                len(buckets),
            )
            for label_errors in errors.T
        ]
        bucket_errors = EMBEDDING_SCALE * np.column_stack(error_sums)
        gradients = (
            bucket_errors @ model.weights.T + WEIGHT_DECAY * model.embeddings,
            model.embeddings.T @ bucket_errors + WEIGHT_DECAY * model.weights,
            errors.sum(axis=0),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                LEARNING_RATE
                * first_moment
                / (1 - 0.9**iteration)
                / (np.sqrt(second_moment / (1 - 0.99**iteration)) + 1e-9)
            )
    return model
