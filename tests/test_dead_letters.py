"""Dead-letter handling in raw file streams. Some test inputs are intentionally corrupted."""

import os
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, regexp_extract

from tests.raw_samples import (
    make_query_name_file,
    make_partially_corrupt_file,
    to_parquet_bytes,
)
from tests.support import make_rule_tables, stopping_before_commit_to, to_sorted_tuples
from zonesift.sources import measurements
from zonesift.sources.files import BatchLog
from zonesift.sources.measurements import stream_measurements
from zonesift.streaming import feeds
from zonesift.streaming.arrivals import ArrivalStore


@pytest.mark.parametrize(
    ("start", "output"),
    [
        (feeds.start_ingest, "rows"),
        (feeds.start_name_feed, "names"),
        (feeds.start_alert_feed, "alerts"),
        (feeds.start_hourly_activity, "hours"),
    ],
)
def test_stream_rejects_corrupt_files_once_and_continues(
    spark, tmp_path, monkeypatch, start, output
):
    monkeypatch.setattr(measurements, "ROWS_PER_TASK", 500)
    if start is feeds.start_alert_feed:
        start = partial(start, tables=make_rule_tables(spark, ["portal.com"]))
    (landing_dir := tmp_path / "landing").mkdir()
    valid_table = pa.table(
        {"query_name": ["porta1.com"], "query_type": ["A"], "timestamp": [0]}
    )
    (landing_dir / "sound.parquet").write_bytes(to_parquet_bytes(valid_table))
    (landing_dir / "half.parquet").write_bytes(
        make_partially_corrupt_file("portal-login.com")
    )
    (landing_dir / "page.parquet").write_text("<html>an error page</html>")

    def run_stream() -> None:
        columns = [
            "file_url",
            "row_no",
            "query_name",
            "query_type",
            "timestamp_ms",
            "status_code",
        ]
        start(
            stream_measurements(spark, str(landing_dir), columns),
            folder=f"{tmp_path}/job",
        ).awaitTermination()

    with stopping_before_commit_to(output):
        run_stream()
    run_stream()
    assert (
        spark.read.parquet(
            *BatchLog(spark, f"{tmp_path}/job/{output}").folders()
        ).count()
        == 1
    )
    rejected = to_sorted_tuples(
        feeds.read_rejected_files(spark, f"{tmp_path}/job"),
        "file_url",
        length("error") > 0,
    )
    assert rejected == [
        (f"file:{landing_dir}/{name}.parquet", True) for name in ("half", "page")
    ]


def test_file_to_alert_pipeline_recovers_from_failure_before_each_commit(
    spark, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    tables = make_rule_tables(spark, ["portal.com"])

    def write_and_ingest(**files: bytes) -> None:
        for name, content in files.items():
            (landing_dir / f"{name}.parquet").write_bytes(content)
        if "late" in files:
            os.utime(landing_dir / "late.parquet", (10**9, 10**9))
        ArrivalStore(spark, f"{tmp_path}/job").start(
            str(landing_dir), tables
        ).awaitTermination()

    partially_corrupt = make_partially_corrupt_file("portal.evil.com")
    write_and_ingest(
        first=make_query_name_file("porta1.com.", "porta1.com", "x.org"),
        half=partially_corrupt,
    )
    for step in ("files", "names", "alerts"):
        with stopping_before_commit_to(step):
            write_and_ingest(
                late=make_query_name_file("porta1.com", "portal-login.com"),
                rowless=make_query_name_file(),
                empty=b"",
            )
    write_and_ingest()

    store = ArrivalStore(spark, f"{tmp_path}/job")
    file_name = regexp_extract("file_url", r"(\w+)\.parquet", 1)
    report_df = store.file_report()
    assert to_sorted_tuples(
        report_df, file_name, "status", length("error") > 0, *report_df.columns[3:]
    ) == [
        ("empty", "rejected", True, 0, 0, 3, 2),
        ("first", "stored", None, 3, 1, 3, 2),
        ("half", "rejected", True, 0, 0, 3, 2),
        ("late", "stored", None, 2, 2, 3, 2),
        ("rowless", "stored", None, 0, 0, 3, 2),
    ]
    assert to_sorted_tuples(store.alerts(), "suspect") == [
        ("porta1.com",),
        ("portal-login.com",),
    ]
    assert len(spark.read.parquet(f"{tmp_path}/job/files/data/*/rows").columns) == 100
