"""Tests for the physical plan properties that determine whether queries scale."""

import random
import re
import string
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import get_executed_plan, setting, table, to_sorted_tuples
from zonesift.operators import skew
from zonesift.operators.text_keys import with_typo_keys
from zonesift.plans import (
    archive,
    audits,
    detection,
    history,
    hosting,
    infrastructure,
    portfolio,
    reports,
)
from zonesift.sources.files import ensure_checkpoint_dir


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_scoring_uses_one_pruned_scan_and_shuffles_only_names_and_brand_matches(
    spark, data_dir, capsys
):
    plan = get_executed_plan(detection.score_pairs(spark, data_dir), capsys)
    lookup_columns = {
        "list_name",
        "entry",
        "kind",
        "original",
        "substitute",
        "rule_text",
    }
    other_scans = [
        columns for columns in columns_read(plan) if not columns <= lookup_columns
    ]
    assert other_scans == [{"query_name", "cname_name", "mx_address", "ns_address"}]
    # Apart from the domain names, only the brand rule's substrings and its few matches are shuffled.
    shuffle_keys = set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert shuffle_keys <= {"domain", "suspect", "suspect_text", "target_text"}
    assert not re.search("Python|Arrow", plan)


def test_security_checks_prune_unused_columns(spark, data_dir, capsys):
    columns = set.union(
        *columns_read(
            get_executed_plan(reports.security_checks(spark, data_dir), capsys)
        )
    )
    assert "headers" in columns
    assert not columns & {"body", "subject", "ip4_address", "registrar"}


@pytest.mark.parametrize(
    "query",
    [
        detection.score_pairs,
        hosting.ip_report,
        portfolio.portfolio_combo_squats,
        audits.brand_in_page_title,
    ],
    ids=lambda query: query.__name__,
)
def test_fuzzy_and_range_joins_are_equi_joins(spark, data_dir, capsys, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, data_dir), capsys)
    )


def test_listing_traversal_does_not_shuffle_pages(spark, data_dir, capsys):
    plan = get_executed_plan(archive.listed_files(spark, data_dir), capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(url" not in plan


def test_date_filter_prunes_partitions(spark, data_dir, capsys):
    records, days = history.ensure_date_partitioned(
        spark.read.parquet(f"{data_dir}/dns_records.parquet"), "query_name"
    )
    plan = get_executed_plan(history.filter_by_date(records, days[0]), capsys)
    assert re.search(rf"PartitionFilters: \[[^]]*\(day#\d+ = {days[0].day}\)", plan)


def test_logs_are_filtered_to_portfolio_before_aggregation(spark, data_dir, capsys):
    plan = get_executed_plan(portfolio.portfolio_weak_spots(spark, data_dir), capsys)
    # The plan is printed top down, so this matches an aggregate above a semi-join with no shuffle in between.
    agg_over_semi_join = (
        r"partial_max_by(?:(?!Exchange|FileScan).)*?BroadcastHashJoin[^\n]*LeftSemi"
    )
    assert len(re.findall(agg_over_semi_join, plan, re.DOTALL)) == 2


@pytest.mark.parametrize("length", [3, 4, 5])
def test_short_label_typo_keys_match_under_one_percent_of_pairs(spark, length):
    rng, key_dfs = random.Random(length), []
    for role in ("target", "suspect"):
        labels = [
            ("".join(rng.choices(string.ascii_lowercase, k=length)),)
            for _ in range(1000)
        ]
        key_dfs.append(
            with_typo_keys(
                table(spark, f"{role}_label string", labels), role, exact_if_short=True
            )
        )
    assert key_dfs[0].join(key_dfs[1], "key").count() < 1000 * 1000 / 100


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of each skew join in the infrastructure jobs."""
    row_counts = []
    original_join = infrastructure.skew_join

    def skew_join_spy(*args, **kwargs):
        joined = original_join(*args, **kwargs)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(infrastructure, "skew_join", skew_join_spy)
    return row_counts


def test_overlapping_ip_sets_do_not_cause_quadratic_joins(spark, joined_rows):
    rng, max_join_sizes = random.Random(0), []
    for name_count in (250, 1000):
        ip_sets = {f"n{i}": set(rng.sample(range(20), 8)) for i in range(name_count)}
        pool = table(
            spark,
            "domain string, ip string",
            [(name, str(ip)) for name in ip_sets for ip in ip_sets[name]],
        )
        verdicts = pool.select("domain", lit(True).alias("is_phishing")).distinct()
        expected = {
            name: sum(bool(ips & other) for other in ip_sets.values()) - 1
            for name, ips in ip_sets.items()
        }
        assert (
            dict(
                to_sorted_tuples(
                    infrastructure.count_phishing_neighbours(pool, verdicts),
                    "domain",
                    "related_count",
                )
            )
            == expected
        )
        max_join_sizes.append(max(joined_rows))
    assert (
        max_join_sizes[1] <= 5 * max_join_sizes[0] and max_join_sizes[1] < 1000 * 8 * 7
    )


def test_identical_ip_sets_are_deduplicated_before_joining(spark, joined_rows):
    pool = table(
        spark,
        "domain string, ip string",
        [(f"n{n}", f"ip{ip}") for n in range(400) for ip in range(65)],
    )
    verdicts = pool.select("domain", lit(True).alias("is_phishing")).distinct()
    neighbour_counts = infrastructure.count_phishing_neighbours(pool, verdicts)
    assert (
        to_sorted_tuples(neighbour_counts.drop("domain")) == [(65, 399, 399, 0)] * 400
    )
    assert max(joined_rows) <= 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_regardless_of_key_counts(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(skew, "SALTED_KEYS", 3)
    left_keys = (
        ["hot"] * 60
        + ["unmatched"] * 40
        + ["beyond"] * 20
        + [None] * 30
        + ["uncounted"] * 9
        + ["overrated"]
    )
    left = table(spark, "number bigint, key string", list(enumerate(left_keys)))
    right_keys = ["hot", "hot", "beyond", "uncounted", "overrated", "unused", None]
    right = table(spark, "value bigint, key string", list(enumerate(right_keys)))
    estimated_counts = [
        ("hot", 60),
        ("unmatched", 40),
        ("beyond", 20),
        ("overrated", 99),
    ]
    counts = table(spark, "key string, count bigint", estimated_counts)
    joined = skew.skew_join(
        left, right, ["key"], how, salt_by="number", key_counts=counts
    )
    expected = left.join(right, "key", how)
    assert joined.columns == expected.columns
    assert sorted(joined.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_known_hot_key_is_salted_in_a_single_join_without_aqe(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts = df.groupBy("key").count()
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = skew.skew_join(df, counts, ["key"], salt_by="id", key_counts=counts)
        assert get_executed_plan(joined, capsys).count("SortMergeJoin") == 1
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


def test_cluster_requires_explicit_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
