"""Score documents with a hashed maximum-entropy language model (based on Mikolov et al., 2011).

Each token is mapped to a *symbol*. The most frequent words get dedicated symbols; all others share one symbol per
suffix bucket. Symbol probabilities come from a hierarchical softmax whose logits sum the weights of four context
features: the previous word, its symbol, the previous bigram, and the word two positions back. Feature hashing lets
every word, however rare, act as a context while the weight tables stay fixed in size. Within a shared symbol,
probability is split by smoothed corpus counts. A token is encoded with a word hash in the high bits and its symbol in
the low bits.

The vocabulary grows with the corpus, so it stays in a DataFrame and only the most frequent words are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from zonesift.llm import PickleByValue
from zonesift.llm.words import (
    CASE_FOLDING_TABLE,
    TokenizedTexts,
    to_binary_array,
    from_binary_array,
    mix,
    lengths_to_offsets,
    slice_batches,
)
from zonesift.operators.skew import skew_join
from zonesift.sources.files import make_scratch_path

# The softmax tree has three levels of 16 branches, so one feature's weights at one node fill exactly one cache line.
BRANCH_BITS, LEVELS = 4, 3
BRANCHING_FACTOR = 1 << BRANCH_BITS
NUM_SYMBOLS = BRANCHING_FACTOR**LEVELS
SUFFIX_BUCKETS = 256
FEATURES, FEATURE_BITS = 4, 16

BROADCAST_WORDS = 500_000
# Number of tokens a task buffers and pre-aggregates before emitting partial counts.
COUNT_BUFFER_TOKENS = 4_000_000

# Training runs for one epoch. Each step splits a subset of the documents into shards, trains them in parallel from
# the same initial weights, and then merges their weight updates.
TRAINING_STEPS = 3
SHARD_TOKENS = 4_000_000
BATCH_TOKENS = 4096
LEARNING_RATE = 0.3
# Initial update count for each weight row. Damps early updates so a context seen only once has little influence.
PRIOR_VISITS = 30
# Controls how quickly a weight row is assumed to converge to its optimum; see :func:`_expected_convergence`.
CURVATURE = 0.15

# Key of the end-of-text token. Words are identified by 64-bit keys whose lowest byte depends only on the suffix.
END_TOKEN_KEY = 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model and unigram log-probabilities for every document, training on six sevenths of the ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(
        documents, held_out=crc32(col("doc_id").cast("string")) % 7 == 2
    )


def score_documents(
    documents: DataFrame, held_out: Column, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document without truncation.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities:
    ``base_score`` from a unigram baseline with add-one smoothing, and ``score`` from the model.

    A null or empty text contains only the end token. Rows where ``held_out`` is null are held out. Each row is counted
    and scored independently, regardless of ``doc_id``; other columns are ignored. Word frequency ties are broken by
    key. With no training rows every token is unknown, and an empty input produces no rows.
    """
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(spark, "language-model")
    is_held_out = coalesce(held_out, lit(True))
    texts = documents.select(
        "doc_id", is_held_out.alias("held_out"), col("text").cast("string")
    )

    vocabulary = (
        texts.where(~col("held_out"))
        .select("text")
        .mapInArrow(_count_tokens, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary.write.parquet(f"{scratch_dir}/vocabulary")
    vocabulary = spark.read.schema(vocabulary.schema).parquet(
        f"{scratch_dir}/vocabulary"
    )

    # Derive the frequency cutoff from a histogram. A top-k query would send every partition's top rows to one task.
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "as_frequent", F.sum("words").over(Window.orderBy(desc("count")))
    )
    max_rare_count = (
        cumulative.where(col("as_frequent") > broadcast_words)
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    frequent_words = vocabulary.where(col("count") > max_rare_count)
    suffix_counts = vocabulary.groupBy(
        pmod("word", SUFFIX_BUCKETS).alias("ending")
    ).agg(F.sum("count").alias("tokens"), count("*").alias("words"))
    lexicon = Lexicon(frequent_words.toArrow(), suffix_counts.toArrow())

    # Materialize the encoded tokens (four bytes each) so training and scoring do not have to reread the raw text.
    encoded_docs = texts.mapInArrow(
        partial(
            _encode_texts, shared=spark.sparkContext.broadcast(PickleByValue(lexicon))
        ),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, symbols binary, "
        "log_counts double, log_shares double, rare_words array<long>",
    ).withColumn("row", monotonically_increasing_id())
    encoded_docs.write.parquet(f"{scratch_dir}/symbols", compression="zstd")
    encoded_docs = spark.read.schema(encoded_docs.schema).parquet(
        f"{scratch_dir}/symbols"
    )

    model = _train(
        encoded_docs.where(~col("held_out")).select("doc_id", "symbols"), lexicon
    )
    broadcast_model = spark.sparkContext.broadcast(PickleByValue(model))

    @arrow_udf("double")
    def score_symbols(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"symbols": texts})], "symbols")
        scores = [
            broadcast_model.value.log10_probabilities(
                *from_binary_array(chunk["symbols"], "<u4")
            )
            for chunk in chunks
        ]
        return pa.array(np.concatenate([[], *scores]))

    # Words that are frequent in training are handled by the broadcast, so only held-out texts can skew this join.
    rare_tokens = encoded_docs.select(
        "row", "held_out", explode("rare_words").alias("word")
    )
    held_out_counts = rare_tokens.where(col("held_out")).groupBy("word").count()
    rare_word_stats = (
        skew_join(
            rare_tokens, vocabulary, ["word"], salt_by="row", key_counts=held_out_counts
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    scored_docs = encoded_docs.select(
        "row",
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - size("rare_words")).alias("n_frequent"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(lexicon.n_tokens + lexicon.n_words + 1)
        ).alias("base"),
        (col("log_shares") + score_symbols("symbols")).alias("modelled"),
    )
    return (
        scored_docs.join(rare_word_stats.hint("merge"), "row", "left")
        .fillna({"rare_known": 0, "rare_log_counts": 0.0})
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_frequent") + col("rare_known")).alias("n_known"),
            lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
            (col("base") + col("rare_log_counts")).alias("base_score"),
            (col("modelled") + col("rare_log_counts")).alias("score"),
        )
    )


class Lexicon:
    """Frequent-word counts and the word-to-symbol mapping.

    A word's *mass* is its add-one smoothed count. A suffix bucket's mass is the total for the words sharing its symbol,
    plus one for unseen words. Symbols are numbered by descending mass, so each tree class is a frequency band.
    """

    def __init__(self, frequent_words: pa.Table, suffix_counts: pa.Table):
        self.n_tokens, self.n_words = (
            int(suffix_counts[name].to_numpy().sum()) for name in ("tokens", "words")
        )
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.keys = pd.Index(frequent_words["word"].to_numpy())
        word_masses = frequent_words["count"].to_numpy() + 1.0
        word_suffixes = self.keys.to_numpy() % SUFFIX_BUCKETS
        top_k = slice(NUM_SYMBOLS - SUFFIX_BUCKETS)

        suffix_masses = np.ones(SUFFIX_BUCKETS)
        suffix_masses[suffix_counts["ending"].to_numpy()] += (
            suffix_counts["tokens"].to_numpy() + suffix_counts["words"].to_numpy()
        )
        suffix_masses -= np.bincount(
            word_suffixes[top_k], word_masses[top_k], SUFFIX_BUCKETS
        )
        masses = np.concatenate([suffix_masses, word_masses[top_k]])
        symbols = np.argsort(np.argsort(-masses, kind="stable")).astype("<u2")

        self.symbol_masses = np.zeros(NUM_SYMBOLS)
        self.symbol_masses[symbols] = masses
        # One entry per frequent word, then one per suffix bucket for rare words, whose counts are joined in later.
        self.symbols = np.concatenate(
            [
                symbols[SUFFIX_BUCKETS:],
                symbols[word_suffixes[top_k.stop :]],
                symbols[:SUFFIX_BUCKETS],
            ]
        )
        self.log_counts = np.concatenate(
            [np.log10(word_masses), np.zeros(SUFFIX_BUCKETS)]
        )
        self.log_shares = self.log_counts - np.log10(self.symbol_masses[self.symbols])


@dataclass
class Model:
    """Hierarchical softmax with unigram logits in ``priors[level][node]`` and additive context ``weights``."""

    priors: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def untrained(cls, symbol_masses: np.ndarray) -> "Model":
        masses = [
            symbol_masses.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(
                axis=2
            )
            + 1e-20
            for level in range(LEVELS)
        ]
        priors = [
            np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
            for mass in masses
        ]
        return cls(
            priors, np.zeros((FEATURES << FEATURE_BITS, BRANCHING_FACTOR), np.float32)
        )

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text's symbol sequence."""
        probabilities = np.ones(len(symbols))
        for batch, _, exp_logits, normalizers, target_indices in self._decisions(
            symbols, offsets
        ):
            probabilities[batch] *= (
                exp_logits.ravel().take(target_indices) / normalizers
            )
        return np.add.reduceat(np.log10(probabilities), offsets[:-1])

    def descend(
        self, symbols: np.ndarray, offsets: np.ndarray, visits: np.ndarray
    ) -> None:
        """Run mini-batch SGD on the negative log-likelihood. Each row's learning rate decays with its ``visits``."""
        # View adjacent weights as one complex number to halve the number of scatter-add operations.
        weight_pairs = self.weights.view(np.complex64).ravel()
        lanes = np.arange(BRANCHING_FACTOR // 2)[:, None]
        for _, feature_rows, exp_logits, normalizers, target_indices in self._decisions(
            symbols, offsets
        ):
            gradient = exp_logits * (-1 / normalizers)[:, None]
            gradient.ravel()[target_indices] += 1
            # Transpose so NumPy's inner loops run over the whole batch rather than one short row.
            lane_gradients = gradient.view(np.complex64).T.copy().view(np.float32)
            np.add.at(visits, feature_rows.ravel(), np.float32(1))
            learning_rates = (
                LEARNING_RATE / np.sqrt(visits.take(feature_rows))
            ).repeat(2, axis=1)
            for row_offsets, lr in zip(feature_rows * len(lanes), learning_rates):
                np.add.at(
                    weight_pairs,
                    (row_offsets + lanes).ravel(),
                    (lane_gradients * lr).view(np.complex64).ravel(),
                )

    def _decisions(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield, per mini-batch and tree level: the batch slice, each feature's weight row indices, the exponentiated
        logits, their softmax normalizers, and the flat index of each token's target branch in those logits.
        """
        prev_tokens = np.roll(symbols.astype(np.uint32), 1)
        symbols = symbols.astype(np.uint32) % NUM_SYMBOLS
        prev_tokens[offsets[:-1]] = NUM_SYMBOLS
        prev2_tokens = np.roll(prev_tokens, 1)
        prev2_tokens[offsets[:-1]] = NUM_SYMBOLS
        bigram_hashes = (prev_tokens ^ prev_tokens >> 15) * np.uint32(
            0x85EBCA6B
        ) + prev2_tokens
        contexts = np.stack(
            [prev_tokens, prev_tokens % NUM_SYMBOLS, bigram_hashes, prev2_tokens]
        )
        hashes = contexts * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        table_offsets = (np.arange(FEATURES) << FEATURE_BITS)[:, None]
        ones = np.ones(BRANCHING_FACTOR, np.float32)

        # Strided batches draw tokens from across all texts, so no single text dominates an update.
        n_batches = math.ceil(len(symbols) / BATCH_TOKENS)
        for batch_index in range(n_batches):
            batch = slice(batch_index, None, n_batches)
            targets = symbols[batch].copy()
            batch_hashes = hashes[:, batch].copy()
            row_offsets = np.arange(len(targets)) * BRANCHING_FACTOR
            for level, priors in enumerate(self.priors):
                children = targets >> BRANCH_BITS * (LEVELS - 1 - level)
                nodes = children >> BRANCH_BITS
                feature_rows = (
                    (batch_hashes + (nodes + BRANCHING_FACTOR**level))
                    & (1 << FEATURE_BITS) - 1
                ) + table_offsets
                logits = priors.take(nodes, axis=0)
                for rows in feature_rows:
                    logits += self.weights.take(rows, axis=0)
                exp_logits = np.exp(logits.clip(-60, 25, out=logits), out=logits)
                yield batch, feature_rows, exp_logits, np.einsum(
                    "ij,j->i", exp_logits, ones
                ), row_offsets + (children & BRANCHING_FACTOR - 1)


def _train(encoded_docs: DataFrame, lexicon: Lexicon) -> Model:
    """Train the model with iterative parameter mixing (McDonald, Hall and Mann, 2010).

    Weight deltas are summed per row across shards, then scaled to the convergence expected if one task had applied all
    the updates. In effect, deltas are summed for rare contexts and averaged for contexts that converged in every shard.
    Only the fixed-size table of updates is collected to the driver.
    """
    sc = encoded_docs.sparkSession.sparkContext
    model = Model.untrained(lexicon.symbol_masses)
    visits = np.full(len(model.weights), PRIOR_VISITS, np.float32)
    n_shards = max(1, math.ceil(lexicon.n_tokens / TRAINING_STEPS / SHARD_TOKENS))
    delta_cols = [f"change_{branch}" for branch in range(BRANCHING_FACTOR)]
    agg_cols = ["visits", "progress", *delta_cols]
    schema = ", ".join(["row long", *(f"{name} float" for name in agg_cols)])

    for step in range(TRAINING_STEPS):
        broadcast_state = sc.broadcast(PickleByValue((model, visits)))
        updates = (
            encoded_docs.where(pmod(F.hash("doc_id"), TRAINING_STEPS) == step)
            .repartitionById(n_shards, pmod(xxhash64("doc_id"), n_shards).cast("int"))
            .sortWithinPartitions(xxhash64("doc_id", "symbols"))
            .mapInArrow(
                partial(_train_shard, shared=broadcast_state, changes=delta_cols),
                schema,
            )
            .groupBy("row")
            .agg(*(F.sum(name).cast("float").alias(name) for name in agg_cols))
            .toArrow()
        )
        broadcast_state.unpersist()
        rows = updates["row"].to_numpy()
        new_visits = updates["visits"].to_numpy()
        scale = (
            _expected_convergence(visits[rows], new_visits)
            / updates["progress"].to_numpy()
        )
        visits[rows] += new_visits
        for branch, name in enumerate(delta_cols):
            model.weights[rows, branch] += scale * updates[name].to_numpy()
    return model


def _expected_convergence(visits: np.ndarray, new_visits: np.ndarray) -> np.ndarray:
    """Estimate the fraction of the distance to its optimum that a weight row covers in ``new_visits`` more updates."""
    total_step_size = (
        2
        * LEARNING_RATE
        * new_visits
        / (np.sqrt(visits + new_visits) + np.sqrt(visits))
    )
    return -np.expm1(-CURVATURE * total_step_size)


def _train_shard(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, changes: list[str]
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the model on one shard and yield the deltas for each updated weight row."""
    initial_model, initial_visits = shared.value
    model = Model(initial_model.priors, initial_model.weights.copy())
    visits = initial_visits.copy()
    for batch in slice_batches(batches, "symbols"):
        model.descend(*from_binary_array(batch["symbols"], "<u4"), visits)
    rows = np.flatnonzero(visits != initial_visits)
    deltas = (model.weights[rows] - initial_model.weights[rows]).T
    new_visits = (visits - initial_visits)[rows]
    progress = _expected_convergence(initial_visits[rows], new_visits)
    yield pa.record_batch(
        {
            "row": rows,
            "visits": new_visits,
            "progress": progress,
            **dict(zip(changes, deltas)),
        }
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys, including end tokens, and the offsets of each text in that array."""
    words = TokenizedTexts(texts, CASE_FOLDING_TABLE)
    ends = words.starts + words.lengths
    last_two_bytes = words.data.take(ends - 2).astype(np.uint64) << 8 | words.data.take(
        ends - 1
    )
    keys = (
        words.hashes() * SUFFIX_BUCKETS + mix(last_two_bytes) % SUFFIX_BUCKETS
    ).view(np.int64)
    return np.insert(keys, words.bounds[1:], END_TOKEN_KEY), lengths_to_offsets(
        words.counts + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_token_keys(batch["text"])[0])
        if sum(map(len, buffer)) >= COUNT_BUFFER_TOKENS:
            yield pa.record_batch(
                list(np.unique(np.concatenate(buffer), return_counts=True)),
                ["word", "count"],
            )
            buffer = []
    if buffer:
        yield pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["word", "count"],
        )


def _encode_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, along with its partial log scores from the lexicon and its rare-word keys."""
    lexicon = shared.value
    for batch in slice_batches(batches):
        keys, offsets = _token_keys(batch["text"])
        entries = lexicon.keys.get_indexer(keys)
        rare_positions = np.flatnonzero(entries < 0)
        entries[rare_positions] = (
            len(lexicon.keys) + keys[rare_positions] % SUFFIX_BUCKETS
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets),
                "symbols": to_binary_array(
                    (keys >> 32).astype("<u4") * NUM_SYMBOLS
                    + lexicon.symbols.take(entries),
                    offsets,
                ),
                "log_counts": np.add.reduceat(
                    lexicon.log_counts.take(entries), offsets[:-1]
                ),
                "log_shares": np.add.reduceat(
                    lexicon.log_shares.take(entries), offsets[:-1]
                ),
                "rare_words": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets), keys[rare_positions]
                ),
            }
        )
