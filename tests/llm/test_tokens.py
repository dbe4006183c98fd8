"""Tests that token files and packed sequences preserve the tokenizer's token IDs exactly."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from zonesift.llm import packing, tokens

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(FOLDER / tokens.DEFAULT_TOKENIZER))
ENCODER = tokens.Encoder(str(FOLDER / tokens.DEFAULT_TOKENIZER), end_id=0)
FRAGMENTS = [
    *"  \n\n\t\r.,.!'asZ7é漢🙂\x00\x85\xa0 　×",
    "the",
    "'ll",
    "...",
    "<|endoftext|>",
]


def reference_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2000)
    for seed in range(6):
        text = " ".join(generate_words(seed, 500))
        assert ENCODER.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(FOLDER / "word_bpe_49k.json")
    text = "Some  Words, and\nmore."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokens.Encoder(path, end_id=70_000).encode(pa.array([text, None]))[
        0
    ].tolist() == [*expected, 70_000, 70_000]


def test_variable_byte_encoding_uses_minimum_width():
    values = np.array([0, 256, 65_536, 2**32 - 1, 255, 65_535, 2**24 - 1, 2**24], "<u4")
    control, data = tokens.encode_values(values)
    assert control.tolist() == [0b11_10_01_00] * 2
    assert (
        data.tobytes().hex() == "00"
        "0001"
        "000001"
        "ffffffff"
        "ff"
        "ffff"
        "ffffff"
        "00000001"
    )
    assert tokens.decode_values(control, data).tolist() == values.tolist()


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_words(seed, seed)) for seed in range(200)),
            ],
            -9,
        )
    )
    rows += [(5, "same id"), (5, "same id"), (2**62, "large id")]
    random.Random(0).shuffle(rows)
    tokens.write_token_files(
        tokens.tokenise(table(spark, [*rows, (None, "no id")])),
        str(tmp_path),
        file_bytes=4000,
    )

    expected, start, counts = [], 0, Counter()
    for doc_id, _, ids in sorted(
        (doc_id, len(ids), ids)
        for doc_id, text in rows
        for ids in [reference_token_ids(text)]
    ):
        expected.append((doc_id, start, len(ids), ids_to_bytes(ids)))
        start += len(ids)
        counts.update(ids)
    assert sorted(tokens.read_token_files(spark, str(tmp_path)).collect()) == expected
    ranked_ids = (
        parquet.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids == sorted(counts, key=lambda token: (-counts[token], token))
    files = sorted(tmp_path.glob("ids/*.svb"))
    assert len(files) > 8 and sum(file.stat().st_size for file in files) < 1.5 * start

    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        tokens.read_token_files(spark, str(tmp_path)).collect()


def test_retries_tasks_that_crash_between_file_writes(spark, tmp_path, monkeypatch):
    atomic_output = tokens.atomic_output
    crash_marker = tmp_path / "deaths"

    def crash_on_first_attempt(file_system, path, run_token):
        if TaskContext.get().attemptNumber() == 0 and path.endswith("-00001.svb"):
            crash_marker.touch()
            os._exit(1)
        return atomic_output(file_system, path, run_token)

    monkeypatch.setattr(tokens, "atomic_output", crash_on_first_attempt)
    rows = [(seed, " ".join(generate_words(seed, 50))) for seed in range(100)]
    tokens.write_token_files(
        tokens.tokenise(table(spark, rows)), f"{tmp_path}/store", file_bytes=1000
    )
    actual = (
        tokens.read_token_files(spark, f"{tmp_path}/store")
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert crash_marker.exists() and actual == [
        (doc_id, ids_to_bytes(reference_token_ids(text))) for doc_id, text in rows
    ]


def test_segments_cover_each_document_and_fill_sequences(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *["a tie"] * 9,
                *(" ".join(generate_words(seed, seed)) for seed in range(150)),
            ]
        )
    )
    tokens_df = tokens.tokenise(table(spark, [*rows, (None, "no id")]))
    segments = packing.pack_sequences(
        tokens_df, window=256, shard_tokens=200_000
    ).collect()

    documents = defaultdict(bytes)
    sequence_lengths = Counter()
    for segment in sorted(segments):
        assert (4 * segment.start, 4 * segment.length) == (
            len(documents[segment.doc_id]),
            len(segment.ids),
        )
        documents[segment.doc_id] += segment.ids
    assert documents == {
        doc_id: ids_to_bytes(reference_token_ids(text)) for doc_id, text in rows
    }
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (segment.offset, 4 * segment.doc_tokens) == (
            sequence_lengths[segment.sequence_id],
            len(documents[segment.doc_id]),
        )
        sequence_lengths[segment.sequence_id] += segment.length
    n_shards = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert (
        n_shards > 1
        and max(sequence_lengths.values()) == 256
        and sum(size < 256 for size in sequence_lengths.values()) <= n_shards
    )


def test_each_sequence_contains_a_single_topic(spark):
    topics = [
        "apple pear plum grape lemon orange cherry peach".split(),
        "iron copper gold silver lead zinc tin nickel".split(),
        "dog cat horse sheep goat wolf bear lion".split(),
    ]
    rng = random.Random(0)
    # Each document has seven words plus the EOS token, so a topic's eight documents fill exactly one sequence.
    rows = [
        (doc_id, " " + " ".join(rng.sample(topics[doc_id % 3], 7)))
        for doc_id in range(24)
    ]
    segments = packing.pack_sequences(
        tokens.tokenise(table(spark, rows)), window=64
    ).collect()
    assert len({(segment.sequence_id, segment.doc_id % 3) for segment in segments}) == 3


def test_sharding_groups_by_topic_and_splits_large_topics(spark):
    topics = [
        "apple"
    ] * 6 + "pear plum iron gold lead zinc dog cat horse sheep goat wolf".split()
    rows = [
        (doc_id, f" {topics[doc_id % 18]}" * 6 + " the") for doc_id in range(18 * 40)
    ]
    # A shard fits about 20 documents, so random sharding would rarely colocate two documents from a small topic.
    segments = packing.pack_sequences(
        tokens.tokenise(table(spark, rows)), window=32, shard_tokens=20 * 108
    ).collect()
    sequence_ids = {segment.sequence_id for segment in segments}
    assert len(
        {(segment.sequence_id, topics[segment.doc_id % 18]) for segment in segments}
    ) == len(sequence_ids)
    assert max(Counter(segment.sequence_id >> 32 for segment in segments).values()) < 40


@pytest.mark.parametrize("pairs_at_once", [packing.PAIRS_AT_ONCE, 0])
def test_packing_order_matches_brute_force_bm25(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(packing, "PAIRS_AT_ONCE", pairs_at_once)
    rows = [
        (seed, " ".join(generate_words(seed, 5 + seed % 50))) for seed in range(120)
    ]
    counts = [Counter(reference_token_ids(text)) for _, text in rows]
    doc_freqs = Counter(term for term_freqs in counts for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for term_freqs in counts) / len(rows)

    def compute_bm25_weight(term: int, term_freqs: Counter) -> int:
        idf = math.log1p((len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return math.ceil(
            256
            * idf
            * term_freqs[term]
            * 2.2
            / (
                term_freqs[term]
                + 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            )
        )

    expected_order, remaining, seed, sequence_length = (
        [0],
        set(range(1, len(rows))),
        0,
        counts[0].total() % 300,
    )
    while remaining:
        scores = {
            doc_id: sum(
                compute_bm25_weight(term, counts[doc_id])
                for term in counts[seed] & counts[doc_id]
            )
            for doc_id in sorted(remaining)
        }
        expected_order.append(best_id := max(scores, key=scores.get))
        remaining.remove(best_id)
        seed = (
            best_id
            if sequence_length == 0 or sequence_length + counts[best_id].total() > 300
            else seed
        )
        sequence_length = (sequence_length + counts[best_id].total()) % 300
    segments_df = packing.pack_sequences(
        tokens.tokenise(table(spark, rows)), window=300
    ).where("start = 0")
    assert [
        segment.doc_id
        for segment in segments_df.orderBy("sequence_id", "offset").collect()
    ] == expected_order


def test_packing_breaks_ties_by_lowest_id_and_keeps_duplicates(spark):
    rows = [(3, "same"), (1, "same"), (2, "same"), (2, "same")]
    segments = (
        packing.pack_sequences(tokens.tokenise(table(spark, rows)))
        .orderBy("offset")
        .collect()
    )
    assert [segment.doc_id for segment in segments] == [1, 2, 2, 3]


def test_reports_include_token_id_checksums(spark, samples):
    data_dir = samples / "sf0.001"
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"])
        for row in parquet.read_table(data_dir / "documents.parquet").to_pylist()
    }
    report_rows = sorted(tokens.token_file_report(spark, str(data_dir)).collect())
    assert {row.doc_id: row.ids_crc32 for row in report_rows} == {
        doc_id: zlib.crc32(ids_to_bytes(ids_by_doc[doc_id])) for doc_id in ids_by_doc
    }
    assert [row.start for row in report_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in report_rows])[:-1],
    ]

    segments = packing.packed_sequence_report(spark, str(data_dir)).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids_to_bytes(
                ids_by_doc[segment.doc_id][
                    segment.start : segment.start + segment.length
                ]
            )
        )


def test_empty_table(spark, tmp_path):
    tokens_df = tokens.tokenise(table(spark, []))
    tokens.write_token_files(tokens_df, str(tmp_path))
    assert tokens.read_token_files(spark, str(tmp_path)).collect() == []
    assert packing.pack_sequences(tokens_df).collect() == []
