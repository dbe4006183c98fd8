"""Tests for persistent bucketed tables and reports built from the current observation tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, pmod

from tests.odd_rows import NOW
from tests.support import (
    get_executed_plan,
    names,
    setting,
    get_plan_below_shuffles,
    stopping_before_commit_to,
    load_tables,
    table,
    to_sorted_tuples,
)
from zonesift.plans.observations import CurrentObservations
from zonesift.plans.reports import Evidence, dossiers
from zonesift.sources.bucketed import NUM_BUCKETS_CONF, BucketedLog
from zonesift.sources.files import BatchLog


def add(log: BucketedLog, df) -> None:
    with log.commit(str(len(log.batches()))) as path:
        log.write(log.aligned(df), path)


def test_compaction_merges_only_similarly_sized_parts(spark, tmp_path):
    with setting(spark, NUM_BUCKETS_CONF, 2):
        log = BucketedLog(spark, f"{tmp_path}/it's odd", "domain string")
    add(log, spark.range(5000).select(md5(col("id").cast("string")).alias("domain")))
    (large_part,) = log.folders()
    for domain, part_count in ("a", 2), ("a", 3), ("b", 2):
        add(log, names(spark, domain))
        log.compact(lambda df: df.distinct(), max_parts=2)
        assert (log.folders()[0], len(log.folders())) == (large_part, part_count)
    reopened_log = BucketedLog(spark, f"{tmp_path}/it's odd", "domain string")
    assert (
        reopened_log.buckets,
        reopened_log.batches(),
        reopened_log.read().count(),
    ) == (2, list("0123"), 5002)
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("buckets", [3, 20])
def test_finds_new_domains_without_shuffling_bucketed_table(
    spark, tmp_path, capsys, buckets
):
    with setting(spark, NUM_BUCKETS_CONF, buckets):
        log = BucketedLog(spark, str(tmp_path), "domain string")
    add(log, names(spark, "a"))
    add(log, names(spark, "b"))
    new_df = log.unknown(names(spark, "a", "b", "c", "c").distinct())
    plan = get_executed_plan(new_df, capsys)
    assert (
        to_sorted_tuples(new_df) == [("c",)]
        and "FileScan" in plan
        and "FileScan" not in get_plan_below_shuffles(plan)
    )


def test_appends_to_existing_unbucketed_table(spark, tmp_path):
    with BatchLog(spark, str(tmp_path)).commit("0") as path:
        names(spark, "a").write.parquet(path)
    add(log := BucketedLog(spark, str(tmp_path), "domain string"), names(spark, "b"))
    assert to_sorted_tuples(log.unknown(names(spark, "a", "b", "c"))) == [("c",)]


def test_dossiers_from_current_observations_match_full_history_without_shuffling_buckets(
    spark, data_dir, tmp_path, capsys
):
    history = load_tables(spark, data_dir, Evidence)
    rules_df = spark.read.parquet(f"{data_dir}/suffix_rules.parquet")
    with setting(spark, NUM_BUCKETS_CONF, 3):
        current = CurrentObservations(spark, str(tmp_path))
    # Build two overlapping batches; a domain's older and newer observations can land in either one.
    split_ids = [pmod(F.hash(*df.columns[:2]), 3) for df in history]
    first_batch, second_batch = (
        Evidence(
            *(
                df.where(split_id != excluded)
                for df, split_id in zip(history, split_ids)
            )
        )
        for excluded in (0, 1)
    )
    current.add(first_batch, "first")
    with stopping_before_commit_to("tls_probes"):
        current.add(second_batch, "second")
    CurrentObservations(spark, str(tmp_path)).add(second_batch, "second")

    domains_df = history.dns_records.select(col("query_name").alias("domain")).union(
        history.http_probes.select("domain_name")
    )
    expected_df, actual_df = (
        dossiers(domains_df, evidence, rules_df, NOW).select("dossier")
        for evidence in (history, current.evidence())
    )
    plan = get_executed_plan(actual_df, capsys)
    assert plan.count(
        "Bucketed: true"
    ) == 5 and "Bucketed" not in get_plan_below_shuffles(plan)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_dns_answers_are_shuffled_with_narrow_schema_and_stored_losslessly(
    spark, tmp_path, monkeypatch
):
    def spy_aligned(log: BucketedLog, df):
        column_counts.append(len(df.columns))
        return original_aligned(log, df)

    column_counts = []
    original_aligned = BucketedLog.aligned
    monkeypatch.setattr(BucketedLog, "aligned", spy_aligned)
    answers = [
        {},
        {"soa_serial": 7},
        {"soa_serial": 7, "soa_mname": ""},
        {"ds_key_tag": 1, "mx_preference": 0},
    ]
    records_df = table(
        spark,
        "dns_records",
        [{"query_name": "A.test."} | answer for answer in answers * 2],
    )
    current = CurrentObservations(spark, str(tmp_path))
    current.add(
        Evidence(
            records_df,
            *(table(spark, table_name, []) for table_name in Evidence._fields[1:]),
        ),
        "first",
    )

    stored_df = current.evidence().dns_records
    assert to_sorted_tuples(stored_df.drop("domain")) == to_sorted_tuples(
        records_df.select(stored_df.columns[1:]).distinct()
    )
    assert 0 < max(column_counts) < len(stored_df.columns) / 3
