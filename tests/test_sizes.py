"""Tests for table size estimation and size-based join strategies."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, count_if, format_string, repeat

from tests.odd_rows import NOW
from tests.support import (
    get_executed_plan,
    names,
    make_rule_tables,
    setting,
    load_tables,
    table,
    to_sorted_tuples,
)
from zonesift.operators import membership
from zonesift.operators.components import connected_components
from zonesift.operators.membership import BloomFilter
from zonesift.operators.sizes import Size, checkpointed, measure_size, write_and_measure
from zonesift.operators.skew import BROADCAST_BYTES, skew_join
from zonesift.plans import archive, detection, scans
from zonesift.plans.reports import (
    REPORT_COLUMNS,
    Evidence,
    get_latest_registrations,
    build_domain_facts,
)


def test_measure_size_includes_nested_strings(spark):
    schema = "`a.b` string, n int, deep array<struct<tags: array<string>>>, pairs map<string, binary>"
    df = table(
        spark,
        schema,
        [("é", 1, [{"tags": ["x" * 1000, None]}], {"k": b"v" * 100}), (None,) * 4],
    )
    assert measure_size(df) == Size(2, 2 * 40 + 2 + (16 + 2 * 8 + 1000) + (24 + 101))


@pytest.mark.parametrize("length", [0, 7])
def test_checkpoint_and_write_measure_size_in_same_job(spark, tmp_path, length):
    df = spark.range(length)
    tracker = spark.sparkContext.statusTracker()
    for name, materialize in ("checkpoint", checkpointed), (
        "write",
        lambda df: write_and_measure(df, f"{tmp_path}/rows"),
    ):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{name}-{length}"
        )
        materialized_df, size = materialize(df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (materialized_df.count(), size) == (length, Size(length, 16 * length))
        assert len(tracker.getJobIdsForGroup(job_group)) <= 1


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (100_000, False)])
def test_few_but_wide_rows_are_not_broadcast(spark, capsys, width, is_broadcast):
    wide_df = spark.range(3).withColumn("text", repeat(col("id").cast("string"), width))
    with setting(spark, BROADCAST_BYTES, 100_000):
        joined_df = skew_join(
            spark.range(5), wide_df, ["id"], salt_by="id", table_rows=3
        )
    assert (
        "BroadcastHashJoin" in get_executed_plan(joined_df, capsys),
        joined_df.count(),
    ) == (is_broadcast, 3)


@pytest.mark.parametrize(("length", "is_broadcast"), [(3, True), (6000, False)])
def test_watchlist_with_very_long_domain_is_not_broadcast(
    spark, capsys, length, is_broadcast
):
    watched_domain = "w" * length + ".portal.com"
    comparison = detection.Comparison(
        names(spark, "portal.evil.com"),
        make_rule_tables(spark, [watched_domain]).config_lists,
    )
    pairs_df = detection.find_embedded_labels(comparison)
    assert (
        bool(re.search(r"BroadcastHashJoin \[key", get_executed_plan(pairs_df, capsys)))
        == is_broadcast
    )
    assert to_sorted_tuples(pairs_df.distinct()) == [
        (watched_domain, "portal.evil.com", True, True)
    ]


@pytest.mark.parametrize(
    ("most_blocks", "strangers"), [(membership.MOST_BLOCKS, 500), (10, 90_000)]
)
def test_bloom_filter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch, most_blocks, strangers
):
    monkeypatch.setattr(membership, "MOST_BLOCKS", most_blocks)
    df = spark.range(100_000).withColumn("key", format_string("n%d.test", "id"))
    is_member = col("id") % 10 == 0
    filtered_df = BloomFilter(df.where(is_member).select("key"), 10_000).sieve(
        df, col("key")
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert (
        filtered_df.columns == df.columns
        and true_positives == 10_000
        and false_positives <= strangers
    )


def test_evidence_is_filtered_before_shuffle_when_domains_exceed_broadcast_limit(
    spark, data_dir, capsys, without_broadcast
):
    evidence = load_tables(spark, data_dir, Evidence)
    suffix_rules_df = spark.read.parquet(f"{data_dir}/suffix_rules.parquet")
    domains_df, size = checkpointed(
        evidence.whois_lookups.where("lookup_id % 9 = 0").selectExpr(
            "domain_name AS domain"
        )
    )
    filtered_evidence = evidence.about(domains_df, size)
    assert all(
        filtered_df.count() < full_df.count() / 2
        for filtered_df, full_df in zip(filtered_evidence, evidence)
    )
    plan = get_executed_plan(
        get_latest_registrations(filtered_evidence.whois_lookups, NOW), capsys
    )
    assert re.search(
        r"partial_max_by(?:(?!Exchange).)*?BroadcastHashJoin[^\n]*bloom_block",
        plan,
        re.DOTALL,
    )
    actual, expected = (
        to_sorted_tuples(
            build_domain_facts(domains_df, tables, suffix_rules_df, NOW),
            *REPORT_COLUMNS,
        )
        for tables in (filtered_evidence, evidence)
    )
    assert actual == expected


@contextmanager
def without_counting(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "count",
            lambda df: pytest.fail("A job was started just to count"),
        )
        yield


def test_totals_do_not_trigger_separate_count_job(spark, tmp_path):
    edges_df = table(
        spark, "url string, child_url string", [("a", "b"), ("b", "c"), ("c", "a")]
    )
    records_df = table(
        spark,
        "dns_records",
        [{"file_url": "f", "row_no": 0, "query_name": "porta1.com"}],
    )
    records_df.coalesce(1).write.parquet(f"{tmp_path}/records")
    (path,), rule_tables = tmp_path.glob("records/*.parquet"), make_rule_tables(
        spark, ["portal.com"]
    )
    with without_counting(spark):
        assert (
            archive.traverse_breadth_first(
                names(spark, "a").toDF("start_url"), lambda _: edges_df, None
            )[1].rows
            == 3
        )
        assert (
            len(
                set(
                    to_sorted_tuples(
                        connected_components(edges_df.toDF("a", "b")), "component"
                    )
                )
            )
            == 1
        )
        assert (
            scans.scan_measurements(
                spark, str(path), rule_tables, f"{tmp_path}/report", NOW
            ).total_domains
            == 1
        )
