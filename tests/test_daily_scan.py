"""Tests for the daily scan of a chunk store. Some input files are intentionally corrupted."""

import re
from collections import defaultdict
from datetime import date

from pyspark.sql.functions import day

from tests.odd_rows import NOW
from tests.raw_samples import (
    make_query_name_file,
    names_in,
    try_read_parquet,
    read_table_rows,
    url,
    connect_with_query_names,
)
from tests.support import read_json_lines, make_rule_tables, table, to_sorted_tuples
from zonesift.plans import scans_sql
from zonesift.plans.daily_scan import FIRST_RUN_TIME, DailyScans, daily_store_scan
from zonesift.plans.ingest import ChunkStore, Layout


def test_daily_scan_matches_reference_sql_for_each_date(spark, data_dir):
    files_by_date = defaultdict(list)
    for download in read_table_rows(data_dir, "raw_files"):
        date_match = re.search(
            r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/", download["file_url"]
        )
        if (
            date_match
            and (file_table := try_read_parquet(download["content"])) is not None
        ):
            files_by_date[date(*map(int, date_match.groups()))].append(
                (file_table, 1 + (download["fetched_at"] >= FIRST_RUN_TIME))
            )

    expected = []
    columns = "domain, is_suspicious, score, matched_targets, high_risk_targets, total_domains"
    for scan_date, files in files_by_date.items():
        file_tables, run_numbers = zip(*files)
        reference_scan = connect_with_query_names(
            data_dir, set().union(*map(names_in, file_tables))
        ).sql(scans_sql.WATCH_LIST_RESULTS)
        file_stats = len(file_tables), sum(map(len, file_tables)), max(run_numbers)
        expected += [
            (scan_date, *result, *file_stats)
            for result in reference_scan.select(columns).fetchall()
        ]
    actual_df = daily_store_scan(spark, data_dir, layout=Layout(chunk_size=100))
    assert len(files_by_date) > 1 and to_sorted_tuples(actual_df) == sorted(
        expected, key=repr
    )


def test_late_arriving_file_reprocesses_only_its_own_date(spark, tmp_path):
    store = ChunkStore(spark, f"{tmp_path}/store")
    rule_tables = make_rule_tables(spark, ["portal.com"])
    scans = DailyScans(store, f"{tmp_path}/scans", sources=["a"])

    def ingest_and_scan(files: dict[str, bytes]) -> list[int]:
        store.add_raw(table(spark, "file_url string, content binary", files.items()))
        return [scan_date.day for scan_date in scans.catch_up(rule_tables, NOW)]

    ignored_files = {
        url(4): b"junk",
        url(32): make_query_name_file("porta1.com"),
        url(5, source="b"): make_query_name_file("porta1.com"),
    }
    assert ingest_and_scan(
        {
            url(1, "old"): make_query_name_file("portal.net"),
            url(2): make_query_name_file("x.org"),
        }
        | ignored_files
    ) == [1, 2]
    (chunk_path,) = tmp_path.glob("store/old-*/1.parquet")
    chunk_path.write_text("unreadable")
    assert ingest_and_scan(
        {
            url(2, "late"): make_query_name_file("x.org.", "portal.net"),
            url(3): make_query_name_file(),
        }
    ) == [2, 3]
    assert scans.catch_up(rule_tables, NOW) == []

    columns = (
        day("scan_date"),
        "matched_targets",
        "total_domains",
        "file_count",
        "total_rows",
        "last_run",
    )
    assert to_sorted_tuples(scans.results(), *columns) == [
        (1, 1, 1, 1, 1, 1),
        (2, 1, 2, 2, 3, 2),
        (3, 0, 0, 1, 0, 2),
    ]
    scores_by_date = dict(to_sorted_tuples(scans.results(), "scan_date", "score"))
    for scan_date, report_dir in to_sorted_tuples(
        scans.dates(), "scan_date", "report_folder"
    ):
        matches = read_json_lines(f"{report_dir}/matches/scan_date={scan_date}")
        assert all(
            match["target"] == "portal.net" and "typosquatting" in match["patterns"]
            for match in matches
        )
        assert (
            sum(match["similarity_score"] for match in matches)
            == scores_by_date[scan_date]
        )
        assert (
            len(read_json_lines(f"{report_dir}/summaries/scan_date={scan_date}")) == 2
        )
