"""Repeated passages, near duplicates and benchmark overlap, each against a version that tries everything."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyarrow import parquet

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from zonesift.llm import decontamination, near_duplicates, repeats
from zonesift.llm.words import mix
from zonesift.operators import skew


def sample_rows(samples, name: str, key: str) -> list[tuple]:
    rows = parquet.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist()
    return [(row[key], row["text"]) for row in rows]


def reference_remove_repeats(
    rows: list[tuple], size: int
) -> dict[int, tuple[int, int, str]]:
    words = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    windows = Counter(
        tuple(own[at : at + size])
        for own in words.values()
        for at in range(len(own) - size + 1)
    )
    result = {}
    for doc_id, own in words.items():
        starts = [
            at
            for at in range(len(own) - size + 1)
            if windows[tuple(own[at : at + size])] > 1
        ]
        removed = {at + step for at in starts for step in range(size)}
        kept = b" ".join(word for at, word in enumerate(own) if at not in removed)
        result[doc_id] = len(own), len(removed), kept.decode()
    return result


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    generator = random.Random(seed)
    words = list(words)
    for _ in range(n_edits):
        words[generator.randrange(len(words))] = generator.choice(["xa", "xe", "xi"])
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 12, 35])
def test_repeats_equal_counting_every_window(spark, size):
    passage = generate_words(1, 90)
    generator = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(
                [*generate_words(n, n), *passage[: 30 + n], *generate_words(-n - 50, 9)]
            )
            for n in range(2, 12)
        ),
        *(apply_random_edits(passage, seed, 2) for seed in range(150)),
        *(" ".join(generator.choices("ab", k=300)) for _ in range(6)),
        "la " * 80,
        " \n ".join([*generate_words(70, size), "between", *generate_words(70, size)]),
        " ".join(
            [*generate_words(71, size - 1), "between", *generate_words(71, size - 1)]
        ),
        " ".join(generate_words(72, 60)),
        " ".join(generate_words(72, 60)).upper(),
    ]
    rows = list(enumerate(texts, -5))
    generator.shuffle(rows)
    found = repeats.remove_repeats(table(spark, rows), size).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.text) for row in found
    } == reference_remove_repeats(rows, size)


def test_salting_a_common_passage_changes_nothing_and_finds_anchors_and_seeds_once(
    spark, monkeypatch
):
    def counting(step):
        texts = spark.sparkContext.accumulator(0)

        def counted(batches, min_words):
            for batch in batches:
                texts.add(len(batch))
                yield from step([batch], min_words)

        monkeypatch.setattr(repeats, step.__name__, counted)
        return texts

    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    winnowed = counting(repeats._anchors)
    seeded = counting(repeats._seeds)
    rows = [
        (seed, apply_random_edits(generate_words(1, 120), seed, seed % 3))
        for seed in range(200)
    ]
    found = repeats.remove_repeats(table(spark, rows), 35).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.text) for row in found
    } == reference_remove_repeats(rows, 35)
    assert winnowed.value == seeded.value == len(rows)


@pytest.mark.parametrize(
    ("module", "limit", "value"),
    [(skew, "ROWS_PER_SALT", 20), (repeats, "GROUP_BYTES", 2000)],
)
def test_a_split_group_that_differs_from_its_pivot_gets_new_ones(
    spark, monkeypatch, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    passage = generate_words(1, 60)
    variants = [
        apply_random_edits(passage, 0, 3),
        *(apply_random_edits(passage, 1 + seed % 40, seed % 2) for seed in range(70)),
    ]
    rows = list(enumerate(variants))
    found = repeats.remove_repeats(table(spark, rows), 35).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.text) for row in found
    } == reference_remove_repeats(rows, 35)


def test_no_window_is_removed_on_a_hash_alone(spark, monkeypatch):
    monkeypatch.setattr(
        repeats, "gram_hashes", lambda hashes, size: hashes[size - 1 :] % 2
    )
    monkeypatch.setattr(repeats, "mix", lambda values: values % 2)
    rows = [
        (seed, apply_random_edits(generate_words(seed % 9, 40), seed, 2))
        for seed in range(14)
    ]
    found = repeats.remove_repeats(table(spark, rows), 12).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.text) for row in found
    } == reference_remove_repeats(rows, 12)


def test_repeats_are_maximal_and_a_repeated_row_is_one_document(spark):
    rows = [
        (1, "a b c d x e f g"),
        (2, "y a b c d e f g z"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "p q r"),
    ]
    found = repeats.remove_repeats(table(spark, rows), 3).collect()
    assert sorted((row.doc_id, row.repeats) for row in found) == [
        (1, [(0, 4), (5, 8)]),
        (2, [(1, 8)]),
        (3, []),
    ]


def test_repeated_passage_report(spark, samples):
    expected = reference_remove_repeats(sample_rows(samples, "documents", "doc_id"), 35)
    found = repeats.repeated_passage_report(spark, str(samples / "sf0.001")).collect()
    assert sorted(found) == [
        (doc_id, n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept) in sorted(expected.items())
    ]


def brute_force_duplicate_groups(rows: list[tuple], percent: int) -> list[tuple]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {
            tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            united = groups[a] | groups[b]
            groups.update(dict.fromkeys(united, united))
    return sorted(
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 1500])
def test_groups_equal_comparing_all_pairs(spark, block_shingles):
    base = generate_words(1, 160)
    chain = generate_words(2, 400)
    passage = generate_words(3, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base, seed, 1 + seed % 4) for seed in range(120)),
        *(" ".join(chain[start : start + 104]) for start in range(0, 200, 8)),
        *(
            " ".join([*passage, *generate_words(seed, 3 + seed % 30)])
            for seed in range(100, 160)
        ),
        *["Many  Copies\nof this"] * 30,
        "many copies of THIS",
        # 17 of 20 shingles is exactly the threshold, and 16 of 19 just below it.
        *(" ".join(generate_words(4, count)) for count in (21, 24)),
        *(" ".join(generate_words(5, count)) for count in (20, 23)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    found = near_duplicates.near_duplicate_groups(
        table(spark, rows), 0.85, block_shingles=block_shingles
    )
    assert sorted(found.collect()) == brute_force_duplicate_groups(rows, 85)


def test_twins_that_share_only_a_template_are_not_compared_across_blocks(
    spark, monkeypatch, either_join
):
    compared = set()
    tiles_across_blocks = near_duplicates._tiles_across_blocks

    def recording(members, block_shingles):
        compared.update(row.doc_id for row in members.collect())
        return tiles_across_blocks(members, block_shingles)

    monkeypatch.setattr(near_duplicates, "_tiles_across_blocks", recording)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    template = generate_words(1, 150)
    twins = [
        " ".join([*template, *generate_words(seed, 50), ending])
        for seed in range(2, 62)
        for ending in ("yes", "no")
    ]
    nearly_bare = [
        " ".join([*template, *generate_words(seed, 10 + seed % 8)])
        for seed in range(100, 120)
    ]
    rows = list(enumerate([*twins, *nearly_bare]))
    found = near_duplicates.near_duplicate_groups(
        table(spark, rows), 0.85, block_shingles=1500
    )
    assert sorted(found.collect()) == brute_force_duplicate_groups(rows, 85)
    assert compared and min(compared) >= len(twins)


def test_near_duplicate_report(spark, samples, either_join):
    found = near_duplicates.near_duplicate_report(
        spark, str(samples / "sf0.001")
    ).collect()
    assert sorted(found) == brute_force_duplicate_groups(
        sample_rows(samples, "documents", "doc_id"), 85
    )


def test_rows_that_share_an_id_share_a_group(spark):
    rows = [
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (4, "e"),
        (4, "e"),
        (None, "e"),
    ]
    found = (
        near_duplicates.near_duplicate_groups(table(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(found) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (4, 4)]


def test_early_stopping_changes_no_signature():
    elements = mix(np.arange(1, 2001, dtype=np.uint64))
    alone = near_duplicates.super_min_hash(
        [elements[at : at + 1] for at in range(len(elements))]
    )
    # A single element runs to the end, giving each rank to one slot.
    assert (np.sort(alone >> 40, axis=1) == np.arange(128)).all()
    sizes = [1, 2, 30, 2000]
    together = near_duplicates.super_min_hash([elements[:size] for size in sizes])
    assert (together == [alone[:size].min(axis=0) for size in sizes]).all()


def test_signatures_vary_less_than_independent_minima():
    pools = mix(np.arange(1, 24_001, dtype=np.uint64)).reshape(400, 60)
    left, right = (
        near_duplicates.super_min_hash(list(part))
        for part in (pools[:, :45], pools[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128


def reference_benchmark_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def split(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    owners = {}
    for item_id, text in items:
        words = split(text)
        for at in range(max(len(words) - 12, bool(words))):
            owners.setdefault(words[at : at + 13], set()).add(item_id)
    lengths = {len(window) for window in owners}
    result = []
    for doc_id, text in rows:
        words, hit, found = split(text), set(), set()
        for length in lengths:
            for at in range(len(words) - length + 1):
                if words[at : at + length] in owners:
                    hit.update(range(at, at + length))
                    found |= owners[words[at : at + length]] - {None}
        contaminated = bool(hit) and 20 * len(hit) >= len(words)
        result.append(
            (doc_id, len(words), sorted(hit), sorted(map(str, found)), contaminated)
        )
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 2000])
def test_overlap_equals_looking_up_every_position(spark, shard_bytes):
    generator = random.Random(1)
    item = generate_words(1, 40)
    items = [
        *(
            (number, " ".join(generator.choices("ab", k=number)))
            for number in range(5, 20)
        ),
        *((number, " ".join(item)) for number in (100, 100, 99)),
        (None, "nameless item"),
        (200, "One"),
        (201, "?!"),
        (202, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generator.choices("abbac", k=400)) for _ in range(8)),
        *(
            " ".join([*generate_words(7, padding), *item[5:18]])
            for padding in (0, 247, 248)
        ),
        ", ".join(item).replace("ka", "KA"),
        " ".join(item[:12]),
        " ".join(item[12:24]),
        "a nameless_item",
    ]
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlap(
        table(spark, rows + rows[-3:]), benchmark, shard_bytes=shard_bytes
    )
    assert sorted(found.collect()) == reference_benchmark_overlap(rows, items)


def test_contamination_report(spark, samples):
    rows = sample_rows(samples, "documents", "doc_id")
    items = sample_rows(samples, "benchmark", "item_id")
    expected = [
        (
            doc_id,
            n_words,
            len(hit),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hit, ids, contaminated in reference_benchmark_overlap(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(
            decontamination.contamination_report(
                spark, str(samples / "sf0.001")
            ).collect()
        )
        == expected
    )


def test_empty_tables(spark):
    empty = table(spark, [])
    no_items = empty.withColumnRenamed("doc_id", "item_id")
    assert repeats.remove_repeats(empty).collect() == []
    assert near_duplicates.near_duplicate_groups(empty).collect() == []
    assert decontamination.benchmark_overlap(empty, no_items).collect() == []
    unnamed = table(spark, [(None, "a b")])
    assert decontamination.benchmark_overlap(unnamed, no_items).collect() == [
        (None, 2, [], [], False)
    ]
