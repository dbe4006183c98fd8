"""Test tokenizer alignment against a plain Python reference that encodes each full text. All texts are synthetic."""

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from zonesift.llm import alignment
from zonesift.operators import skew


def tokenizer_files() -> list[str]:
    names = alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_file, b_file = tokenizer_files()
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


@cache
def tokens_of(text: str | None) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return the token ids from tokenizers A and B, followed by the byte offsets of their token boundaries."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [0], [0]
    return (
        a_encoding.ids,
        b_ids,
        *(
            list(accumulate(map(len, tokens), initial=0))
            for tokens in (a_encoding.tokens, b_bytes)
        ),
    )


def reference_links(text: str | None) -> list[tuple[int, int]]:
    a_ids, b_ids, a_offsets, b_offsets = tokens_of(text)
    return [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise(a_offsets))
        for b_id in b_ids[
            bisect_right(b_offsets, start) - 1 : bisect_left(b_offsets, end)
        ]
    ]


def reference_groups(text: str | None) -> list[str]:
    a_ids, b_ids, a_offsets, b_offsets = tokens_of(text)
    return [
        "|".join(
            ",".join(
                map(str, ids[bisect_left(offsets, start) : bisect_left(offsets, end)])
            )
            for ids, offsets in ((a_ids, a_offsets), (b_ids, b_offsets))
        )
        for start, end in pairwise(sorted(set(a_offsets) & set(b_offsets)))
    ]


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    counts = Counter(pair for _, text in rows for pair in set(reference_links(text)))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    doc_metrics = []
    for doc_id, text in rows:
        links, groups = reference_links(text), reference_groups(text)
        sizes = *map(len, tokens_of(text)[:2]), len(groups), len(links)
        sums = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            map(counts.get, links)
        )
        doc_metrics.append((doc_id, *sizes, *sums, ";".join(groups)))
    return doc_metrics, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("block_pairs", [alignment.BLOCK_PAIRS, 400])
def test_alignment_matches_per_row_reference(spark, monkeypatch, block_pairs):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    special = [
        "<|endoftext|> <s></s> <unk> <0x41>",
        "a ▁ is no space",
        "  two  spaces  ",
        " ",
        "it's\u00a0 x\n y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special,
        *["one of many copies"] * 60,
        *(" ".join(generate_words(seed, seed)) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "no id")]
    actual = alignment.align_documents(table(spark, rows), block_pairs=block_pairs)
    expected_metrics, expected_pairs = reference_alignment(rows)
    assert sort_rows(actual.documents.collect()) == sort_rows(expected_metrics)
    assert sort_rows(actual.pairs.collect()) == sort_rows(expected_pairs)


def test_alignment_report_includes_groups_digest(spark, samples):
    documents = parquet.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    doc_metrics, _ = reference_alignment(
        [(row["doc_id"], row["text"]) for row in documents]
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in doc_metrics
    ]
    actual = alignment.alignment_report(spark, str(samples / "sf0.001"))
    assert (
        actual.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_duplicate_texts_are_tokenised_once(spark, monkeypatch):
    aligned_count = spark.sparkContext.accumulator(0)
    original_align = alignment._align

    def spy_align(a_tokens, *args):
        aligned_count.add(len(a_tokens))
        return original_align(a_tokens, *args)

    monkeypatch.setattr(alignment, "_align", spy_align)
    actual = alignment.align_documents(
        table(spark, [(doc_id, f"text {doc_id % 3}") for doc_id in range(300)])
    )
    assert (actual.documents.count(), aligned_count.value) == (300, 3)


@pytest.fixture(scope="module")
def pair() -> alignment.TokenizerPair:
    return alignment.TokenizerPair(*tokenizer_files())


SPACES = " \n\t\r\u00a0\u2003\u0085"
FRAGMENTS = st.sampled_from(
    [*SPACES, *"▁.,'é漢🙂7", "  ", "the", "'s", "Word"]
) | st.text(max_size=2)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_encoding(pair, texts):
    for text, *encodings in zip(texts, *pair.encode(pa.array(texts, pa.binary()))):
        assert [
            np.frombuffer(ids.as_py(), pair.id_type).tolist() for ids in encodings
        ] == list(tokens_of(text)[:2])


def test_handles_empty_table_and_invalid_utf8(spark):
    assert [df.collect() for df in alignment.align_documents(table(spark, []))] == [
        [],
        [],
    ]
    # The text is deliberately invalid UTF-8.
    invalid_df = table(spark, [(1, None)]).withColumn(
        "text", lit(b"caf\xe9").cast("string")
    )
    assert alignment.align_documents(invalid_df).documents.collect() == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
