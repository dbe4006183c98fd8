"""Test joins and graph operators on skewed and edge-case data against pure Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import setting, table, to_sorted_tuples
from zonesift.operators.components import connected_components
from zonesift.operators.skew import skew_join, with_group_size
from zonesift.plans import infrastructure
from zonesift.plans.infrastructure import resolve_aliases, count_phishing_neighbours
from zonesift.plans.scans import get_top_lookalikes

# 90% of the rows share one hot key.
SKEWED_ROWS = [
    ("hot" if row_id % 10 else [None, "a", "b"][row_id % 3], row_id)
    for row_id in range(3000)
]


@pytest.fixture
def skewed(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield table(spark, "key string, id int", SKEWED_ROWS)


def assert_balanced_partitions(df) -> None:
    partition_sizes = Counter(to_sorted_tuples(df, spark_partition_id()))
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = table(
        spark, "key string, fact int", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    joined_df = skew_join(skewed, lookup_df, ["key"], how="left", salt_by="id")
    assert to_sorted_tuples(joined_df) == sorted(
        ((key, n, {"hot": 1, "a": 2}.get(key)) for key, n in SKEWED_ROWS), key=repr
    )
    assert_balanced_partitions(joined_df)


def test_with_group_size_distributes_hot_key_across_partitions(skewed):
    sizes = Counter(key for key, _ in SKEWED_ROWS)
    result_df = with_group_size(skewed, "key", "size", salt_by="id")
    assert to_sorted_tuples(result_df) == sorted(
        ((key, n, sizes[key] if key else None) for key, n in SKEWED_ROWS), key=repr
    )
    assert_balanced_partitions(result_df.where(col("size") > 0))


def test_top_lookalikes_returns_top_n_per_target(skewed):
    pairs_df = skewed.where((col("key") == "hot") | (col("id") == 10)).select(
        col("key").alias("target"),
        col("id").cast("string").alias("suspect"),
        lit(["typosquatting"]).alias("patterns"),
        col("id").alias("similarity_score"),
    )
    top_rows = to_sorted_tuples(
        get_top_lookalikes(pairs_df, 2),
        "target",
        "similarity_score",
        "rank",
        "candidates",
    )
    assert top_rows == [("a", 10, 1, 1), ("hot", 2998, 2, 2700), ("hot", 2999, 1, 2700)]


def test_connected_components_of_chains_stars_and_cycles(spark, either_join):
    rng = random.Random(6)
    edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(120)]
    edges += [("star", f"ray{i}") for i in range(200)] + [("self", "self")]
    edges += [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    actual = to_sorted_tuples(
        connected_components(table(spark, "a string, b string", edges * 2))
    )
    assert len(actual) == len(expected)
    members = {
        label: frozenset(node for node, component in actual if component == label)
        for _, label in actual
    }
    assert {node: members[label] for node, label in actual} == expected


def test_resolve_aliases_follows_chains_and_returns_null_for_cycles(spark, either_join):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(37)]
    cycles = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into", "x"),
        ("far", "into"),
    ]
    expected = [(f"c{i}", "c37", 37 - i) for i in range(37)] + [
        (alias, None, None) for alias, _ in cycles
    ]
    aliases_df = table(spark, "alias string, target string", chain + cycles)
    assert to_sorted_tuples(resolve_aliases(aliases_df)) == sorted(expected, key=repr)


@pytest.mark.parametrize("max_listed", [3, 64])
def test_neighbours_sharing_multiple_ips_are_counted_once(
    spark, max_listed, either_join
):
    rng = random.Random(7)
    domain_ips = {
        f"n{n}": {f"ip{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 7))}
        for n in range(300)
    }
    verdicts = {
        name: rng.random() < 0.5 for name in rng.sample(list(domain_ips), 200)
    } | {"homeless": True}
    expected = []
    for name in filter(verdicts.get, verdicts):
        neighbour_verdicts = [
            verdicts.get(other)
            for other in domain_ips
            if other != name and domain_ips[other] & domain_ips.get(name, set())
        ]
        expected.append(
            (
                name,
                len(domain_ips.get(name, ())),
                len(neighbour_verdicts),
                neighbour_verdicts.count(True),
                neighbour_verdicts.count(None),
            )
        )

    hosting_df = table(
        spark,
        "domain string, ip string",
        [(name, ip) for name, ips in domain_ips.items() for ip in ips],
    )
    result_df = count_phishing_neighbours(
        hosting_df,
        table(spark, "domain string, is_phishing boolean", verdicts.items()),
        max_listed,
    )
    assert to_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_neighbours_are_counted_across_multiple_bitmaps_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(infrastructure, "BITMAP_WORDS", 1)
    monkeypatch.setattr(infrastructure, "ROWS_PER_TASK", 200)
    rng = random.Random(9)
    domain_ips = {f"n{i}": set(rng.sample(range(30), 5)) for i in range(2000)}
    hosting_df = table(
        spark,
        "domain string, ip string",
        [(name, str(ip)) for name in domain_ips for ip in domain_ips[name]],
    )
    verdicts_df = table(
        spark,
        "domain string, is_phishing boolean",
        [(name, True) for name in list(domain_ips)[:50]],
    )
    expected = {
        name: sum(bool(domain_ips[name] & ips) for ips in domain_ips.values()) - 1
        for name in list(domain_ips)[:50]
    }
    assert (
        dict(
            to_sorted_tuples(
                count_phishing_neighbours(hosting_df, verdicts_df),
                "domain",
                "related_count",
            )
        )
        == expected
    )
