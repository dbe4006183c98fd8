"""Idempotency of daily jobs and streams: interrupted writes, reruns and restarts must not change the results."""

import random
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, size, unix_millis

from tests.support import (
    TABLE_SCHEMAS,
    assert_same_table,
    connect,
    make_rule_tables,
    stopping_before_commit_to,
    load_tables,
    table,
    to_sorted_tuples,
)
from zonesift.operators.chunking import RecordsWithFileStats
from zonesift.plans import detection_sql
from zonesift.plans.detection import RuleTables
from zonesift.plans.history import (
    combined_inventory,
    merge_into_inventory,
    publish_feeds,
    raise_daily_alerts,
)
from zonesift.sources.files import BatchLog
from zonesift.streaming import feeds, feeds_sql


def make_dns_records(spark, names_by_day: dict[int, list[str]]):
    rows = [
        {
            "file_url": f"h/year=2025/month=01/day=0{day}/f",
            "row_no": row_no,
            "query_name": name,
            "timestamp_ms": day,
        }
        for day, query_names in names_by_day.items()
        for row_no, name in enumerate(query_names)
    ]
    return table(spark, "dns_records", rows * 2)


def read_committed_rows(spark, folder: Path):
    """Read the committed rows of a persistent table."""
    return spark.read.parquet(*BatchLog(spark, str(folder)).folders())


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = "key string, total bigint"
    batch_log = BatchLog(spark, str(tmp_path))
    assert spark.read.schema(schema).parquet(*batch_log.folders()).isEmpty()
    for batch_id, expected_parts in enumerate([1, 2, 3, 1], 1):
        for _ in range(2):
            feeds.upsert_batch(
                table(spark, schema, [("a", 1), ("a", 1)]),
                f"batch_{batch_id}",
                batch_log,
                sum_by_key,
                3,
            )
        assert (
            to_sorted_tuples(sum_by_key(read_committed_rows(spark, tmp_path))),
            len(batch_log.folders()),
        ) == ([("a", 2 * batch_id)], expected_parts)
    assert len(batch_log.unused_folders()) == 3


def test_interrupted_merge_preserves_previous_inventory(spark, tmp_path):
    records_df = make_dns_records(
        spark, {1: ["a.test", "A.test."], 2: ["a.test", "b.test"]}
    )
    inventory_dir = tmp_path / "names"
    columns = ("domain", unix_millis("first_seen"), size("days"), "record_count")
    merge_into_inventory(records_df, date(2025, 1, 2), str(inventory_dir))
    with stopping_before_commit_to("names"):
        merge_into_inventory(records_df, date(2025, 1, 1), str(inventory_dir))
    assert to_sorted_tuples(
        combined_inventory(read_committed_rows(spark, inventory_dir)), *columns
    ) == [("a.test", 2, 1, 1), ("b.test", 2, 1, 1)]
    merge_into_inventory(records_df, date(2025, 1, 1), str(inventory_dir))
    assert to_sorted_tuples(
        combined_inventory(read_committed_rows(spark, inventory_dir)), *columns
    ) == [("a.test", 1, 2, 3), ("b.test", 2, 1, 1)]
    assert BatchLog(spark, str(inventory_dir)).batches() == [
        "2025-01-02_0",
        "2025-01-01_1",
    ]


def test_next_run_recovers_alerts_from_interrupted_run(spark, tmp_path):
    records_df = make_dns_records(
        spark,
        {
            1: ["portal-login.com"],
            2: ["portal-login.com", "porta1.com", "harmless.org"],
        },
    )
    tables = make_rule_tables(spark, ["portal.com"])
    with stopping_before_commit_to("alerts"):
        raise_daily_alerts(records_df, [date(2025, 1, 1)], tables, str(tmp_path))
    for day in (2, 1, 2):
        alerts_df = raise_daily_alerts(
            records_df, [date(2025, 1, day)], tables, str(tmp_path)
        )
        assert to_sorted_tuples(alerts_df, "suspect", F.day("alert_date")) == [
            ("porta1.com", 2),
            ("portal-login.com", 1),
        ]


def test_late_arriving_file_is_merged_once(spark, tmp_path):
    early_df = make_dns_records(spark, {1: ["a.test"]})
    late_df = make_dns_records(spark, {1: ["a.test", "porta1.com"]}).withColumn(
        "file_url", concat("file_url", lit("2"))
    )
    tables = make_rule_tables(spark, ["portal.com"])
    inventory_dir = tmp_path / "names"
    for records_df in (
        early_df.limit(0),
        early_df,
        early_df.union(late_df),
        early_df.union(late_df),
    ):
        merge_into_inventory(
            records_df, date(2025, 1, 1), str(inventory_dir), max_parts=1
        )
        alerts_df = raise_daily_alerts(
            records_df, [date(2025, 1, 1)], tables, str(tmp_path)
        )
    inventory_df = combined_inventory(read_committed_rows(spark, inventory_dir))
    assert to_sorted_tuples(inventory_df, "domain", size("days"), "record_count") == [
        ("a.test", 1, 2),
        ("porta1.com", 1, 1),
    ]
    assert to_sorted_tuples(alerts_df, "suspect") == [("porta1.com",)]
    assert len(BatchLog(spark, str(inventory_dir)).batches()) == 2


def test_republishing_same_date_does_not_overwrite_feed(spark, tmp_path):
    now = datetime.now(timezone.utc)
    lookup = {
        "lookup_id": 1,
        "observed_at": now - timedelta(days=1),
        "creation_date": [now - timedelta(days=2)],
    }
    for name in ("first.test", "second.test"):
        feed_df = publish_feeds(
            table(spark, "whois_lookups", [lookup | {"domain_name": name}]),
            str(tmp_path),
            [now],
        )
        assert to_sorted_tuples(feed_df, "domain", "age_days") == [("first.test", 2)]


def run_in_three_batches(
    spark,
    data_dir: str,
    landing_dir: Path,
    start_query,
    input_tables: list[str],
    fail_at: str | None,
) -> None:
    """Stream rows in random order with duplicates. Restart the query for each batch, then once with no new data."""
    rng, batches_by_table = random.Random(8), {}
    for name in input_tables:
        rows = parquet.read_table(Path(data_dir, f"{name}.parquet"))
        indices = [*range(len(rows)), *range(0, len(rows), 3)]
        rng.shuffle(indices)
        batches_by_table[name] = [rows.take(indices[offset::3]) for offset in range(3)]
        (landing_dir / f"{name}.parquet").mkdir(parents=True)

    def run_stream() -> None:
        streams = [
            spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
                f"{landing_dir}/{name}.parquet"
            )
            for name in input_tables
        ]
        start_query(*streams, folder=str(landing_dir.parent / "job")).awaitTermination()

    for batch_id in range(3):
        for name, batches in batches_by_table.items():
            parquet.write_table(
                batches[batch_id],
                landing_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        if fail_at and batch_id == 1:
            with stopping_before_commit_to(fail_at):
                run_stream()
        run_stream()
    written_files = set(landing_dir.parent.rglob("*.parquet"))
    run_stream()
    assert set(landing_dir.parent.rglob("*.parquet")) == written_files


def test_name_feed_emits_each_name_once(spark, data_dir, tmp_path):
    original_settings = [
        spark.conf.get(key, None) for key in feeds.ROCKSDB_STATE_STORE_SETTINGS
    ]
    run_in_three_batches(
        spark,
        data_dir,
        tmp_path / "landing",
        feeds.start_name_feed,
        ["dns_records"],
        "names",
    )
    assert [
        spark.conf.get(key, None) for key in feeds.ROCKSDB_STATE_STORE_SETTINGS
    ] == original_settings
    assert any(tmp_path.rglob("*.changelog"))
    expected = (
        connect(tmp_path / "landing").sql(detection_sql.FOUND_NAMES).to_arrow_table()
    )
    assert_same_table(
        read_committed_rows(spark, tmp_path / "job/names").toArrow(), expected
    )


def test_hourly_activity_counts_each_row_once_by_event_time(spark, data_dir, tmp_path):
    run_in_three_batches(
        spark,
        data_dir,
        tmp_path / "landing",
        feeds.start_hourly_activity,
        ["dns_records"],
        "hours",
    )
    expected = (
        connect(tmp_path / "landing").sql(feeds_sql.HOURLY_ACTIVITY).to_arrow_table()
    )
    assert_same_table(
        feeds.hourly_totals(
            read_committed_rows(spark, tmp_path / "job/hours")
        ).toArrow(),
        expected,
    )


def test_latest_successful_lookup_is_kept_regardless_of_arrival_order(
    spark, data_dir, tmp_path
):
    start_query = feeds.start_registration_table
    run_in_three_batches(
        spark, data_dir, tmp_path / "landing", start_query, ["whois_lookups"], "names"
    )
    expected = (
        connect(tmp_path / "landing")
        .sql(feeds_sql.LATEST_SUCCESSFUL_LOOKUPS)
        .to_arrow_table()
    )
    assert_same_table(
        feeds.latest_lookups(
            read_committed_rows(spark, tmp_path / "job/names")
        ).toArrow(),
        expected,
    )


def test_lookups_and_probes_join_across_batches(spark, data_dir, tmp_path):
    input_tables = ["whois_lookups", "http_probes"]
    run_in_three_batches(
        spark,
        data_dir,
        tmp_path / "landing",
        feeds.start_live_new_domains,
        input_tables,
        "matches",
    )
    expected = (
        connect(tmp_path / "landing").sql(feeds_sql.LIVE_NEW_DOMAINS).to_arrow_table()
    )
    assert_same_table(
        read_committed_rows(spark, tmp_path / "job/matches").toArrow(), expected
    )


def test_each_alert_is_raised_once(spark, data_dir, duck, tmp_path):
    start_query = partial(
        feeds.start_alert_feed, tables=load_tables(spark, data_dir, RuleTables)
    )
    run_in_three_batches(
        spark, data_dir, tmp_path / "landing", start_query, ["dns_records"], "alerts"
    )
    expected = duck.sql(detection_sql.HIGH_RISK_PAIRS).to_arrow_table()
    assert_same_table(
        read_committed_rows(spark, tmp_path / "job/alerts").toArrow(), expected
    )


def test_each_streamed_row_is_stored_once(spark, data_dir, duck, tmp_path):
    start_query = partial(feeds.start_ingest, chunk_size=300)
    run_in_three_batches(
        spark, data_dir, tmp_path / "landing", start_query, ["dns_records"], "manifest"
    )
    records_df = read_committed_rows(spark, tmp_path / "job/rows")
    manifest_df = read_committed_rows(spark, tmp_path / "job/manifest")
    assert_same_table(
        records_df.toArrow(),
        duck.sql("SELECT DISTINCT * FROM dns_records").to_arrow_table(),
    )
    row_counts = duck.sql(
        "SELECT file_url, count(DISTINCT row_no) AS total_rows FROM dns_records GROUP BY 1"
    )
    assert_same_table(
        feeds.file_totals(manifest_df).drop("batches").toArrow(),
        row_counts.to_arrow_table(),
    )
    assert (
        max(
            parquet.read_metadata(part).num_rows
            for part in (tmp_path / "job" / "rows").rglob("*.parquet")
        )
        == 300
    )


def test_streamed_rows_are_packed_into_struct_before_shuffle(
    spark, tmp_path, monkeypatch
):
    def deduplicate_spy(self: RecordsWithFileStats, df):
        column_counts.append(len(df.columns))
        return original_deduplicate(self, df)

    column_counts = []
    original_deduplicate = RecordsWithFileStats.without_copies
    monkeypatch.setattr(RecordsWithFileStats, "without_copies", deduplicate_spy)
    records_df = table(
        spark, "dns_records", [{"file_url": "f", "row_no": 0, "soa_serial": 7}] * 2
    )
    records_df.write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(records_df.schema).parquet(
        f"{tmp_path}/landing"
    )
    feeds.start_ingest(stream_df, f"{tmp_path}/job").awaitTermination()
    assert to_sorted_tuples(
        read_committed_rows(spark, tmp_path / "job/rows")
    ) == to_sorted_tuples(records_df.distinct())
    assert column_counts == [3]
