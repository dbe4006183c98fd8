"""Tests for raw measurement files, from download to analysis. The corrupt files are intentional test inputs."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.odd_rows import NOW
from tests.raw_samples import make_partially_corrupt_file, to_parquet_bytes, url
from tests.support import (
    TABLE_SCHEMAS,
    arrow_table,
    assert_same_table,
    load_tables,
    to_sorted_tuples,
)
from zonesift import cli
from zonesift.plans import (
    archive,
    detection,
    history,
    hosting,
    ingest,
    raw_files,
    scans,
)
from zonesift.plans.detection import RuleTables
from zonesift.plans.ingest import (
    ChunkStore,
    Layout,
    convert_to_csv,
    ingest_contents,
    ingest_from_disk,
)
from zonesift.sources import measurements
from zonesift.sources.files import BatchLog
from zonesift.sources.measurements import read_measurements, stream_measurements
from zonesift.sources.raw_parquet import cast_array
from zonesift.sources.schemas import RAW_COLUMN_NAMES, ROW_KEY
from zonesift.streaming import feeds

BASELINE_TABLE = pa.table(
    {"query_name": ["a.test."] * 8192 + ["b.test."], "timestamp": range(8193)}
)
SCHEMA_DRIFT_TABLE = pa.table(
    {
        "resolver": [{"site": "x", "port": 53}, None],
        "as": pa.array([64512, None], pa.uint32()),
        "timestamp": pa.array([1_999_999, -1], pa.timestamp("ns")),
        "worker_id": ["7", "spare"],
        "soa_serial": [3.0, 2.5],
        "mx_address": pa.nulls(2),
    }
)
DOWNLOADS = {
    url(1): to_parquet_bytes(BASELINE_TABLE, row_group_size=5000),
    url(2): to_parquet_bytes(SCHEMA_DRIFT_TABLE, store_schema=False),
    url(3): to_parquet_bytes(BASELINE_TABLE[:0]),
    url(4): make_partially_corrupt_file(),
    url(5): None,
    url(6): b"<html>an error page</html>",
}


@pytest.fixture(scope="module")
def downloads(spark, tmp_path_factory) -> str:
    download_dir = tmp_path_factory.mktemp("downloads")
    rows = [(file_url, NOW, content) for file_url, content in DOWNLOADS.items()]
    parquet.write_table(
        arrow_table("raw_files", rows), download_dir / "raw_files.parquet"
    )
    return str(download_dir)


def test_ingest_preserves_source_columns_and_isolates_corrupt_files(
    spark, downloads, either_join
):
    empty_stats = (0, 0, None, None, None, None)
    assert to_sorted_tuples(raw_files.ingest_raw_files(spark, downloads)) == [
        (
            url(1),
            1,
            "ingested",
            8193,
            8192,
            BASELINE_TABLE.column_names,
            [],
            None,
            "a.test.",
        ),
        (
            url(1),
            2,
            "ingested",
            8193,
            1,
            BASELINE_TABLE.column_names,
            [],
            None,
            "b.test.",
        ),
        (
            url(2),
            1,
            "ingested",
            2,
            2,
            SCHEMA_DRIFT_TABLE.column_names,
            ["as"],
            "ns",
            None,
        ),
        (url(3), 0, "ingested", *empty_stats),
        *((url(day), 0, "failed", *empty_stats) for day in (4, 5, 6)),
    ]


def test_ingested_downloads_are_not_rewritten(spark, downloads, tmp_path):
    raw_df = spark.read.parquet(f"{downloads}/raw_files.parquet")
    store = ChunkStore(spark, str(tmp_path))
    ingest_contents(raw_df, store)
    mtimes = {
        path: path.stat().st_mtime_ns
        for manifest in tmp_path.glob("*/*.json")
        for path in manifest.parent.iterdir()
    }
    errors = ingest_contents(raw_df, store).dropna(subset="error")
    assert to_sorted_tuples(errors, "file_url") == [(url(day),) for day in (4, 5, 6)]
    assert len(mtimes) == 6 and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }


def test_unified_rows_conform_to_table_schema(spark, downloads):
    df = raw_files.unify_raw_measurements(spark, downloads)
    assert to_sorted_tuples(
        df.where(col("file_url") == url(1)), "row_no", "timestamp_ms"
    ) == sorted(zip(range(8193), range(8193)), key=repr)
    columns = (
        "file_url",
        "row_no",
        "query_name",
        "timestamp_ms",
        "asn",
        "worker_id",
        "soa_serial",
        "mx_address",
    )
    assert to_sorted_tuples(df.where(col("file_url") != url(1)), *columns) == [
        (url(2), 0, None, 1, "64512", 7, 3, None),
        (url(2), 1, None, -1, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("values", "target", "expected"),
    [
        (pa.array([2**31 - 1, 2**31, None]), pa.int32(), [2**31 - 1, None, None]),
        (pa.array([2**64 - 1, 5], pa.uint64()), pa.int64(), [None, 5]),
        (
            pa.array(["-3", "0x10", "1e3", "", "٣"]),
            pa.int32(),
            [-3, None, None, None, None],
        ),
        (
            pa.array([64512.0, 0.5, float("nan"), float("inf")]),
            pa.string(),
            ["64512", None, None, None],
        ),
        (pa.array([0.5, 1e300]), pa.float32(), [0.5, None]),
        (pa.array([b"a", b"\xff"]), pa.string(), ["a", None]),
        (pa.array(["a", None]).dictionary_encode(), pa.string(), ["a", None]),
        (pa.array([[1]]), pa.string(), [None]),
        (pa.array([bytes(16), None], pa.uuid()), pa.int32(), [None, None]),
        (pa.array(["7", "{}"], pa.json_()), pa.int32(), [7, None]),
        (pa.array([2, 0.5]).cast(pa.float16()), pa.int64(), [2, None]),
        (pa.array([2**31 - 1], pa.date32()), pa.int64(), [None]),
    ],
)
def test_uncastable_values_become_null(values, target, expected):
    assert cast_array(values, target).equals(pa.array(expected, target))


def test_schema_drift(spark, downloads):
    jan_1, jan_2, jan_3 = (date(2025, 1, day) for day in (1, 2, 3))
    assert to_sorted_tuples(raw_files.raw_schema_drift(spark, downloads)) == [
        ("a", "as", "UINT32", 1, jan_2, jan_2, 2, 1, 2),
        ("a", "mx_address", "INT32", 1, jan_2, jan_2, 2, 2, 2),
        ("a", "query_name", "BYTE_ARRAY", 2, jan_1, jan_3, 8193, 0, 1),
        ("a", "resolver", "NESTED", 1, jan_2, jan_2, 2, 1, 2),
        ("a", "soa_serial", "DOUBLE", 1, jan_2, jan_2, 2, 0, 2),
        ("a", "timestamp", "INT64", 2, jan_1, jan_3, 8193, 0, 0),
        ("a", "timestamp", "TIMESTAMP_NANOS", 1, jan_2, jan_2, 2, 0, 0),
        ("a", "worker_id", "BYTE_ARRAY", 1, jan_2, jan_2, 2, 0, 2),
    ]


def test_large_file_is_chunked_and_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 1500)
    monkeypatch.setattr(measurements, "ROWS_PER_TASK", 300)
    (tmp_path / "zone.parquet").write_bytes(DOWNLOADS[url(1)])
    ingest_from_disk(
        f"{tmp_path}/zone.parquet",
        ChunkStore(spark, f"{tmp_path}/store"),
        Layout(chunk_size=700),
    )
    (manifest,) = (
        json.loads(path.read_text()) for path in tmp_path.glob("store/*/manifest.json")
    )
    chunks = [
        parquet.read_table(path.removeprefix("file:"))
        for path in manifest["chunk_paths"]
    ]
    assert list(map(len, chunks)) == [700] * 11 + [493] and pa.concat_tables(
        chunks
    ).equals(BASELINE_TABLE)
    for source in ("zone.parquet", "store"):
        rows = (
            read_measurements(spark, f"{tmp_path}/{source}")
            .select("row_no", "timestamp_ms")
            .collect()
        )
        assert sorted(rows) == list(zip(range(8193), range(8193)))


@pytest.fixture(scope="module")
def both_forms(spark, data_dir, duck, tmp_path_factory) -> tuple[str, str]:
    """Return two table directories. The second has a chunk store ingested from raw files, some with schema drift."""
    tables_dir = tmp_path_factory.mktemp("stored")
    for name in ("config_lists", "char_pairs", "suffix_rules"):
        (tables_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    contents = []
    for i, (file_url,) in enumerate(
        duck.sql("SELECT DISTINCT file_url FROM dns_records").fetchall()
    ):
        rows = duck.sql(
            "SELECT DISTINCT * FROM dns_records WHERE file_url = ?", params=[file_url]
        ).to_arrow_table()
        rows = rows.drop_columns(["file_url", "row_no"]).rename_columns(
            RAW_COLUMN_NAMES
        )
        type_overrides = (
            {"worker_id": pa.string(), "timestamp": pa.timestamp("ms")} if i % 2 else {}
        )
        drifted_schema = pa.schema(
            (field.name, type_overrides.get(field.name, field.type))
            for field in rows.schema
        )
        contents.append((file_url, NOW, to_parquet_bytes(rows.cast(drifted_schema))))
    store = ChunkStore(spark, f"{tables_dir}/dns_records.parquet")
    ingest_contents(
        spark.createDataFrame(arrow_table("raw_files", contents)),
        store,
        Layout(chunk_size=500),
    )
    return data_dir, str(tables_dir)


@pytest.mark.parametrize(
    "query",
    [
        detection.found_domains,
        hosting.address_churn,
        history.domain_inventory_upsert,
        scans.phishing_scan,
        feeds.stream_found_domains,
    ],
    ids=lambda query: query.__name__,
)
def test_job_results_match_for_chunk_store_and_table(spark, both_forms, query):
    assert_same_table(
        *(query(spark, tables_dir).toArrow() for tables_dir in both_forms)
    )


def test_job_fails_if_required_column_is_missing_from_all_files(spark, tmp_path):
    (tmp_path / "dns_records.parquet").write_bytes(DOWNLOADS[url(2)])
    assert detection.found_domains(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="ip4_address"):
        hosting.address_churn(spark, str(tmp_path))


def test_archive_scan_matches_single_file_scans(spark, data_dir, tmp_path):
    results = raw_files.fetch_and_scan_archive(spark, data_dir).collect()
    contents = dict(
        to_sorted_tuples(
            spark.read.parquet(f"{data_dir}/raw_files.parquet"), "file_url", "content"
        )
    )
    listed_urls = {
        row.file_url for row in archive.listed_files(spark, data_dir).collect()
    }
    assert sorted(row.file_url for row in results) == sorted(listed_urls)
    assert {row.status for row in results} == {"scanned", "failed", "missing"}
    for row in results:
        assert (row.status == "missing") == (row.file_url not in contents)
        assert (row.status == "scanned") == (row[2:] != (None,) * 6)

    scanned = sorted(
        (row for row in results if row.status == "scanned"),
        key=lambda row: row.total_score,
    )
    for i, row in enumerate([scanned[0], scanned[-1]]):
        (path := tmp_path / f"{i}.parquet").write_bytes(contents[row.file_url])
        scan = scans.scan_measurements(
            spark,
            str(path),
            load_tables(spark, data_dir, RuleTables),
            f"{path}-report",
            NOW,
        )
        metrics = scan.results.agg(
            F.sum("score"), F.sum("matched_targets"), count_if("is_suspicious")
        ).first()
        high_risk_targets = sorted(
            {pair.target for pair in scan.pairs.collect() if pair.similarity_score >= 8}
        )
        assert row[2:] == (
            parquet.read_metadata(path).num_rows,
            scan.total_domains,
            *metrics,
            high_risk_targets,
        )


def test_stream_processes_full_backlog_in_bounded_batches(spark, tmp_path):
    landing_dir = tmp_path / "dns_records.parquet"
    landing_dir.mkdir()
    for day in (1, 2):
        (landing_dir / f"{day}.parquet").write_bytes(DOWNLOADS[url(day)])
    assert (
        cli.main(
            [
                "stream",
                "ingest",
                f"{tmp_path}/job",
                "--tables",
                str(tmp_path),
                "--batch-bytes",
                "100",
            ]
        )
        == 0
    )
    batches = BatchLog(spark, f"{tmp_path}/job/rows").folders()
    assert sorted(
        spark.read.parquet(batch).dropna(subset="timestamp_ms").count()
        for batch in batches
    ) == [2, 8193]


def test_stream_ingests_each_stored_file_once_its_manifest_exists(
    spark, downloads, tmp_path
):
    raw_df = spark.read.parquet(f"{downloads}/raw_files.parquet")
    store = ChunkStore(spark, f"{tmp_path}/store")
    for days, expected_count in ((2, 4), 2), ((1, 2), 8195):
        ingest_contents(raw_df.where(col("file_url").isin(*map(url, days))), store)
        feeds.start_ingest(
            stream_measurements(spark, store.root, ROW_KEY), f"{tmp_path}/job"
        ).awaitTermination()
        ingested_df = spark.read.parquet(
            *BatchLog(spark, f"{tmp_path}/job/rows").folders()
        )
        assert ingested_df.count() == expected_count
    assert to_sorted_tuples(ingested_df.groupBy("file_url").count()) == [
        (url(1), 8193),
        (url(2), 2),
    ]


def test_hourly_activity_reads_raw_file_timestamps(spark, tmp_path):
    raw = pa.table(
        {
            "query_type": ["A", "A"],
            "timestamp": pa.array([1, 2], pa.timestamp("ns")),
            "status_code": [0, 3],
        }
    )
    parquet.write_table(raw, tmp_path / "dns_records.parquet")
    activity = feeds.stream_hourly_activity(spark, str(tmp_path))
    assert to_sorted_tuples(
        activity, "query_type", "record_count", "no_such_name", "failed"
    ) == [("A", 2, 1, 0)]


def test_stream_fails_instead_of_dropping_rows_without_keys(spark, tmp_path):
    (tmp_path / "zone.parquet").write_bytes(DOWNLOADS[url(1)])
    unkeyed_stream = spark.readStream.schema(TABLE_SCHEMAS["dns_records"]).parquet(
        f"{tmp_path}/*.parquet"
    )
    with pytest.raises(StreamingQueryException, match="no file_url or row_no"):
        feeds.start_ingest(unkeyed_stream, f"{tmp_path}/job").awaitTermination()


def test_convert_to_csv_uses_explicit_or_default_output_path(spark, tmp_path):
    parquet.write_table(
        pa.table({"as": ["x", None], "tags": [[1], []]}), tmp_path / "zone.parquet"
    )
    output_path = convert_to_csv(
        spark, f"{tmp_path}/zone.parquet", f"{tmp_path}/out/chosen.csv"
    )
    assert Path(output_path).read_text() == '"as","tags"\n"x","[1]"\n,"[]"\n'
    (tmp_path / "zone.csv").write_text("kept")
    assert Path(convert_to_csv(spark, f"{tmp_path}/zone.parquet")).read_text() == "kept"


def test_downloads_from_one_partition_are_chunked_in_parallel(
    spark, tmp_path, monkeypatch
):
    def write_manifests_spy(store: ChunkStore, parts, *args, **kwargs) -> None:
        partition_ids.extend(parts.select(spark_partition_id()).distinct().collect())
        original_write_manifests(store, parts, *args, **kwargs)

    partition_ids = []
    original_write_manifests = ChunkStore.write_manifests
    monkeypatch.setattr(ChunkStore, "write_manifests", write_manifests_spy)
    content = to_parquet_bytes(
        pa.table({"noise": [random.Random(0).randbytes(1 << 20)]})
    )
    downloads = pa.table(
        {"file_url": list(map(url, range(12))), "content": [content] * 12}
    )
    parquet.write_table(downloads, tmp_path / "downloads.parquet")

    results = ingest_contents(
        spark.read.parquet(f"{tmp_path}/downloads.parquet"),
        ChunkStore(spark, f"{tmp_path}/s"),
    )
    assert to_sorted_tuples(results, "status", "total_rows") == [("ingested", 1)] * 12
    assert len(partition_ids) > 1 or spark.sparkContext.defaultParallelism == 1
