"""Tests for the toxicity classifier and language model on held-out rows. All toxic terms are synthetic."""

import math
import random
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table, generate_toxic_text
from zonesift.llm import language_model, toxicity
from zonesift.llm.words import CASE_FOLDING_TABLE, GOLDEN_RATIO_64, TokenizedTexts
from zonesift.operators import skew

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(
    spark, model: toxicity.ToxicityClassifier, texts: list[str | None]
) -> list[float]:
    scored_df = table(spark, list(enumerate(texts))).select(
        toxicity.predict_toxicity(model, col("text"))
    )
    return [score for score, in scored_df.collect()]


@pytest.fixture(scope="module")
def classifier(spark) -> toxicity.ToxicityClassifier:
    rows = [
        (
            seed,
            (
                " ".join(generate_words(seed, 80))
                if seed % 4
                else generate_toxic_text(seed, 80)
            ),
        )
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), rows[0]]
    edge_case_labels = [
        (1000, 1),
        (1001, 0),
        (1003, None),
        (1006, 0),
        (None, 1),
        (0, 0),
        (5000, 1),
    ]
    return toxicity.train_classifier(
        table(spark, rows + edge_case_rows),
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_ngrams_detect_unseen_misspellings(spark, classifier):
    misspellings = ["GRUMBLEWURT", "sniveldrekk", "bl0tchwagger!", "grumbleworts"]
    toxic_texts = [
        generate_toxic_text(seed, 80, misspellings) for seed in range(500, 530)
    ]
    clean_texts = [" ".join(generate_words(seed, 80)) for seed in range(500, 530)]
    assert (
        max(scores(spark, classifier, clean_texts))
        < 0.5
        < min(scores(spark, classifier, toxic_texts))
    )


def test_scores_edge_case_texts_without_truncation(spark, classifier):
    toxic_suffix_text = EDGE_CASE_TEXTS[-1] + " grumblewort" * 10_000
    *edge_case_scores, toxic_score, duplicate_score = scores(
        spark, classifier, [*EDGE_CASE_TEXTS, toxic_suffix_text, toxic_suffix_text]
    )
    assert edge_case_scores[0] == edge_case_scores[1] == edge_case_scores[2] and all(
        0 <= score < 0.5 for score in edge_case_scores
    )
    assert toxic_score == duplicate_score > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    documents_df = table(spark, [(1, "a text")] * len(labels))
    model = toxicity.train_classifier(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert max(scores(spark, model, ["grumblewort", None])) < 0.5
    assert scores(spark, model, []) == []


def test_classifier_learns_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    toxic_terms = ["".join(rng.choices("bcdfghjqwxyaeiou", k=10)) for _ in range(300)]
    texts = [
        (
            " ".join(generate_words(seed, 40))
            if seed % 2
            else generate_toxic_text(seed, 40, toxic_terms)
        )
        for seed in range(6400)
    ]
    labels_df = spark.createDataFrame(
        [(seed, 1 - seed % 2) for seed in range(6000)], LABELS_SCHEMA
    )
    model = toxicity.train_classifier(table(spark, list(enumerate(texts))), labels_df)
    flagged = np.array(scores(spark, model, texts[6000:])) >= 0.5
    assert (
        len(model.buckets) > 4000
        and flagged[0::2].mean() > 0.9
        and not flagged[1::2].any()
    )


def test_toxicity_score_matches_reference_mean_pooling_and_softmax(spark, classifier):
    def hash_to_bucket(ngram: str) -> int:
        return (
            reduce(
                lambda acc, char: (acc + ord(char)) * int(GOLDEN_RATIO_64) % 2**64,
                ngram,
                0,
            )
            >> 43
        )

    text = generate_toxic_text(7, 50)
    embedding_by_bucket = dict(zip(classifier.buckets.tolist(), classifier.embeddings))
    padded_words = [f" {word} " for word in text.split()]
    ngrams = [
        word[end - size : end]
        for word in padded_words
        for size in range(3, 7)
        for end in range(size, len(word) + 1)
    ]
    buckets = [
        *map(hash_to_bucket, ngrams),
        *(TokenizedTexts(pa.array([text]), CASE_FOLDING_TABLE).hashes() >> 43).tolist(),
    ]
    mean_embedding = sum(embedding_by_bucket.get(bucket, 0) for bucket in buckets) / (
        len(buckets) + toxicity.PADDING_SUBWORDS
    )
    exp_logits = np.exp(
        toxicity.EMBEDDING_SCALE * mean_embedding @ classifier.weights + classifier.bias
    )
    assert 1 - scores(spark, classifier, [text])[0] == pytest.approx(
        exp_logits[0] / exp_logits.sum()
    )


def test_training_caps_sample_size_and_resolves_conflicting_labels_as_toxic(spark):
    documents_df = table(spark, [(doc_id, "same") for doc_id in range(10)])
    labels_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(10)] + [(0, 1)], LABELS_SCHEMA
    )
    assert np.exp(
        toxicity.train_classifier(documents_df, labels_df, per_label=3).bias
    ) == pytest.approx([3 + 1.5, 1 + 1])


def test_held_out_accuracy_on_sample_data(spark, samples):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in parquet.read_table(samples / "sf0.1/labels.parquet").to_pylist()
    }
    predictions = toxicity.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def reference_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if not is_held_out(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(
                math.fsum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in doc_tokens
                )
            ),
        )
        for (doc_id, _), doc_tokens in zip(rows, tokens)
    ]


@pytest.mark.parametrize("broadcast_words", [language_model.BROADCAST_WORDS, 20])
def test_unigram_stats_match_reference_regardless_of_broadcast_size(
    spark, broadcast_words
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "never seen"]),
        (3, "one"),
        (3, "ONE two"),
        (None, "no id"),
    ]
    actual = language_model.score_documents(
        table(spark, rows), col("doc_id") > 6, broadcast_words
    ).collect()
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is None or doc_id > 6
    )
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_salting_preserves_scores_for_words_skewed_only_in_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    rows = [
        (0, "a a a b b seldom"),
        *((doc_id, "seldom unseen a " * doc_id) for doc_id in range(1, 40)),
    ]
    actual = language_model.score_documents(
        table(spark, rows), col("doc_id") > 0, broadcast_words=2
    ).collect()
    assert sorted(row[:6] for row in actual) == reference_unigram_scores(
        rows, lambda doc_id: doc_id > 0
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_data(spark, samples):
    documents = (
        parquet.read_table(samples / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    actual = sorted(
        language_model.language_model_scores(spark, str(samples / "sf0.01")).collect()
    )
    rows = [(row["doc_id"], row["text"]) for row in documents]
    assert [row[:6] for row in actual] == reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_skip_gram_features_capture_context_across_unseen_word(spark):
    rng = random.Random(0)
    word_pairs = {"open": "close", "up": "down"}
    rows = [
        (
            doc_id,
            " ".join(
                f"{word} {generate_words(rng.random(), 1)[0]} {word_pairs[word]}"
                for word in words
            ),
        )
        for doc_id in range(300)
        for words in [rng.choices(list(word_pairs), k=40)]
    ]
    held_out = [
        (-2, "open novel close up novel down " * 9),
        (-1, "open novel down up novel close " * 9),
    ]
    scored_df = language_model.score_documents(
        table(spark, rows + held_out), col("doc_id") < 0
    )
    matched, mismatched = sorted(scored_df.collect())[:2]
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 18


def test_rare_words_have_distinct_contexts(spark):
    rows = [(doc_id, "walking north. talking south. " * 20) for doc_id in range(100)]
    held_out = [
        (-2, "walking north. talking south."),
        (-1, "talking north. walking south."),
    ]
    filler = [(100, "north. south. " * 10)]
    scored_df = language_model.score_documents(
        table(spark, rows + filler + held_out), col("doc_id") < 0, 2
    )
    matched, mismatched = sorted(scored_df.collect())[:2]
    assert (
        matched.base_score == pytest.approx(mismatched.base_score)
        and matched.score > mismatched.score + 0.5
    )


def test_sharded_training_retains_most_of_single_shard_gain(
    spark, samples, monkeypatch
):
    def compute_gain() -> tuple[float, int]:
        scored_df = language_model.language_model_scores(
            spark, str(samples / "sf0.01")
        ).where("held_out")
        return scored_df.selectExpr(
            "sum(score - base_score) / sum(n_tokens)", "max(train_tokens)"
        ).first()

    single_shard_gain, n_tokens = compute_gain()
    monkeypatch.setattr(
        language_model, "SHARD_TOKENS", n_tokens // language_model.TRAINING_STEPS // 30
    )
    assert single_shard_gain > 0.1 and compute_gain()[0] > 0.9 * single_shard_gain


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = language_model.Model.untrained(rng.random(language_model.NUM_SYMBOLS))
    model.weights += rng.normal(size=model.weights.shape)
    texts = np.array([(7, 900, symbol) for symbol in range(language_model.NUM_SYMBOLS)])
    sequence_log_probs = model.log10_probabilities(
        texts.ravel(), np.arange(0, texts.size + 1, 3)
    )
    prefix_log_prob = model.log10_probabilities(texts[0, :2], np.array([0, 2]))
    assert (10 ** (sequence_log_probs - prefix_log_prob)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_scores_match_reference_hierarchical_softmax():
    rng = np.random.default_rng(1)
    bits = language_model.FEATURE_BITS
    n_symbols = language_model.NUM_SYMBOLS
    priors = 1 / np.arange(1, n_symbols + 1)
    model = language_model.Model.untrained(priors)
    model.weights += rng.normal(size=model.weights.shape)
    texts = [rng.integers(0, 1 << 32, length).tolist() for length in (1, 2, 3, 5000)]

    def reference_log10_probability(text: list[int]) -> float:
        total = 0
        for skip_context, previous, code in zip(
            [n_symbols, n_symbols, *text], [n_symbols, *text], text
        ):
            contexts = (
                previous,
                previous % n_symbols,
                (previous ^ previous >> 15) * 0x85EBCA6B + skip_context,
                skip_context,
            )
            hashes = [context * 0x9E3779B1 % 2**32 >> 32 - bits for context in contexts]
            node, subtree_priors = 0, priors
            for level, branch in enumerate(
                int(digit, 16) for digit in f"{code % n_symbols:03x}"
            ):
                rows = [
                    (feature << bits) + (context_hash + 16**level + node) % 2**bits
                    for feature, context_hash in enumerate(hashes)
                ]
                exp_logits = subtree_priors.reshape(16, -1).sum(axis=1) * np.exp(
                    model.weights[rows].sum(axis=0, dtype=float)
                )
                total += math.log10(exp_logits[branch] / exp_logits.sum())
                node, subtree_priors = (
                    16 * node + branch,
                    subtree_priors.reshape(16, -1)[branch],
                )
        return total

    actual = model.log10_probabilities(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(
        list(map(reference_log10_probability, texts)), rel=1e-5
    )


def test_language_model_handles_empty_training_set(spark):
    assert language_model.score_documents(table(spark, []), lit(False)).collect() == []
    (row,) = language_model.score_documents(
        table(spark, [(1, "a b")]), lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and math.isfinite(row.score)
