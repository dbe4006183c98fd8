"""Tests for pruning and pushdown when reading raw files and stores. Data to be skipped is intentionally corrupted."""

import errno
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from pyspark.sql.datasource import EqualTo, GreaterThan, IsNull, StringContains

from tests.raw_samples import (
    make_query_name_file,
    to_parquet_bytes,
    url,
    corrupt_column_chunk,
)
from tests.support import (
    arrow_table,
    get_executed_plan,
    get_plan_below_shuffles,
    table,
    to_sorted_tuples,
)
from zonesift import cli
from zonesift.plans import detection, ingest
from zonesift.plans.ingest import ChunkStore, Layout, ingest_contents
from zonesift.sources import data_source, raw_parquet
from zonesift.sources.data_source import MeasurementReader
from zonesift.sources.files import BatchLog
from zonesift.sources.measurements import read_measurements

DOWNLOADS_SCHEMA = "file_url string, content binary"
SPECIAL_CHARS_SOURCE = "b 100%=:"
FILES = {
    url(1): "a1.test",
    url(2): "a2.test",
    url(2, source=SPECIAL_CHARS_SOURCE): "b2.test",
    url(32): "undated.test",
    "https://h.test/elsewhere.parquet": "nowhere.test",
}


def make_chunk_store(
    spark, root: Path, contents: dict[str, bytes], chunk_size: int = 8192
) -> ChunkStore:
    store = ChunkStore(spark, str(root))
    store.add_raw(
        table(spark, DOWNLOADS_SCHEMA, contents.items()), Layout(chunk_size=chunk_size)
    )
    return store


def find_chunk_dir(root: Path, file_url: str) -> Path:
    return {
        json.loads(path.read_text())["source_url"]: path.parent
        for path in root.glob("*/manifest.json")
    }[file_url]


@pytest.fixture(scope="module")
def dated_store(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("dated") / "dns_records.parquet"
    tables_by_url = {
        file_url: pa.table({"query_name": [name], "timestamp": [1]})
        for file_url, name in FILES.items()
    }
    make_chunk_store(
        spark,
        root,
        {
            file_url: to_parquet_bytes(pa_table)
            for file_url, pa_table in tables_by_url.items()
        },
    )
    (find_chunk_dir(root, url(1)) / "1.parquet").write_text("unreadable")
    return root


def test_found_domains_reads_only_domain_columns(spark, tmp_path):
    domain_columns = {
        "query_name": ["a."],
        "cname_name": ["b"],
        "mx_address": ["c"],
        "ns_address": ["d"],
    }
    root = tmp_path / "dns_records.parquet"
    make_chunk_store(
        spark,
        root,
        {
            url(1): to_parquet_bytes(
                pa.table({"txt_text": ["x"], "timestamp": [1], **domain_columns})
            )
        },
    )
    chunk_path = find_chunk_dir(root, url(1)) / "1.parquet"
    chunk_path.write_bytes(
        corrupt_column_chunk(corrupt_column_chunk(chunk_path.read_bytes(), 0, 0), 0, 1)
    )
    assert to_sorted_tuples(detection.found_domains(spark, str(tmp_path))) == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]
    with pytest.raises(PythonException, match="UnreadableFile"):
        read_measurements(spark, str(root), ["txt_text"]).collect()


def test_daily_run_prunes_chunks_from_other_dates(spark, dated_store, tmp_path):
    assert (
        cli.main(
            [
                "daily",
                "inventory",
                "2025-01-02",
                str(tmp_path),
                "--tables",
                str(dated_store.parent),
            ]
        )
        == 0
    )
    inventory_df = spark.read.parquet(*BatchLog(spark, str(tmp_path)).folders())
    assert to_sorted_tuples(inventory_df, "domain") == [("a2.test",), ("b2.test",)]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("file_date > '2025-01-01' AND source = 'a'", ["a2.test"]),
        (f"source IN ('{SPECIAL_CHARS_SOURCE}', 'c')", ["b2.test"]),
        ("file_date IS NULL AND query_name LIKE '%dated%'", ["undated.test"]),
        ("file_date = '2030-01-01'", []),
    ],
)
def test_filters_on_source_and_date_are_pushed_down(
    spark, dated_store, condition, expected
):
    data_source.register(spark)
    records_df = spark.read.load(
        f"file:{dated_store}",
        data_source.FORMAT,
        columns="query_name, source, file_date",
    )
    assert [row.query_name for row in records_df.where(condition).collect()] == expected


def test_dataframe_can_be_reused_with_different_filters(spark, dated_store):
    days = [date(2025, 1, 2), date(2025, 1, 3)]
    records_df = read_measurements(
        spark, str(dated_store), ["query_name", "file_date"], dates=days
    )
    first_day_df, second_day_df = (
        records_df.where(col("file_date") == day) for day in days
    )
    assert (first_day_df.union(second_day_df).count(), records_df.count()) == (2, 2)


def test_partition_planning_uses_index_without_listing_chunk_directories(
    dated_store, monkeypatch
):
    accessed_paths = []

    class SpyFileSystem(fs.LocalFileSystem):
        def get_file_info(self, selector):
            accessed_paths.append(getattr(selector, "base_dir", selector))
            return super().get_file_info(selector)

    monkeypatch.setattr(
        data_source,
        "arrow_path",
        lambda uri: (SpyFileSystem(), uri.removeprefix("file:")),
    )
    reader = MeasurementReader(f"file:{dated_store}", pa.schema([]))
    unsupported_filter = StringContains(("query_name",), "a")
    assert list(
        reader.pushFilters(
            [GreaterThan(("file_date",), date(2025, 1, 1)), unsupported_filter]
        )
    ) == [unsupported_filter]
    planned_urls = {
        split[1] for partition in reader.partitions() for split in partition.value
    }
    assert planned_urls == {url(2), url(2, source=SPECIAL_CHARS_SOURCE)}
    assert accessed_paths and all(
        path.startswith(f"{dated_store}/_") and "2025-01-01" not in path
        for path in accessed_paths
    )


def test_manifests_are_queryable_by_source_and_date(spark, dated_store):
    store = ChunkStore(spark, str(dated_store))
    assert {row.file_url for row in store.manifests().collect()} == FILES.keys()
    filtered_df = store.manifests([date(2025, 1, 2)], [SPECIAL_CHARS_SOURCE])
    assert to_sorted_tuples(
        filtered_df, "source", "file_date", "total_rows", "is_raw"
    ) == [(SPECIAL_CHARS_SOURCE, date(2025, 1, 2), 1, True)]
    assert all(
        "/_index/" in path and "2025-01-02" in path for path in filtered_df.inputFiles()
    )


def test_raw_files_are_pruned_by_directory_and_split_by_row_group(tmp_path):
    pa_table = pa.table({"query_name": [f"name-{i**3}" for i in range(90_000)]})
    for source in "ab":
        (partition_dir := tmp_path / f"source={source}").mkdir()
        parquet.write_table(
            pa_table, partition_dir / "zone.parquet", row_group_size=10_000
        )
    reader = MeasurementReader(
        f"file:{tmp_path}",
        pa.schema({"row_no": pa.int64(), "source": pa.string()}),
        tasks=3,
    )
    assert not list(
        reader.pushFilters([EqualTo(("source",), "b"), IsNull(("file_date",))])
    )
    partition_tables = [
        pa.Table.from_batches(reader.read(partition))
        for partition in reader.partitions()
    ]
    assert list(map(len, partition_tables)) == [30_000] * 3
    assert pa.concat_tables(partition_tables).to_pydict() == {
        "row_no": list(range(90_000)),
        "source": ["b"] * 90_000,
    }


def test_index_entry_is_ignored_until_manifest_is_written(spark, tmp_path, monkeypatch):
    def fail_manifest_write(*args):
        raise InterruptedError

    contents = {url(1): make_query_name_file("a", "b", "c")}
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(ingest, "_write_manifest_files", fail_manifest_write)
        make_chunk_store(spark, tmp_path, contents)
    assert any(tmp_path.glob("_index/*/*/*.parquet"))
    assert read_measurements(spark, str(tmp_path), ["row_no"]).collect() == []
    store = make_chunk_store(spark, tmp_path, contents, chunk_size=2)
    assert to_sorted_tuples(
        read_measurements(spark, str(tmp_path), ["row_no", "query_name"])
    ) == list(enumerate("abc"))
    assert to_sorted_tuples(store.manifests(), "chunk_count") == [(2,)]


def test_opening_store_builds_missing_index(spark, dated_store, tmp_path):
    (tmp_path / "_begun").mkdir()
    (tmp_path / (chunk_dir := find_chunk_dir(dated_store, url(2))).name).mkdir()
    for path in chunk_dir.iterdir():
        (tmp_path / chunk_dir.name / path.name).write_bytes(path.read_bytes())
    with pytest.raises(FileNotFoundError, match="no index"):
        MeasurementReader(f"file:{tmp_path}", pa.schema([])).partitions()
    assert to_sorted_tuples(
        read_measurements(spark, ChunkStore(spark, str(tmp_path)).root, ["query_name"])
    ) == [("a2.test",)]


def test_key_columns_are_generated_regardless_of_raw_file_schema(spark, tmp_path):
    edge_case_columns = {
        "worker_id": pa.array([bytes(16)] * 2, pa.uuid()),
        "rtt": pa.array([0.5, 2]).cast(pa.float16()),
    }
    make_chunk_store(
        spark,
        tmp_path,
        {
            url(1): to_parquet_bytes(
                pa.table(
                    {"file_url": ["other", None], "row_no": [7, 7], **edge_case_columns}
                )
            )
        },
    )
    records_df = read_measurements(
        spark, str(tmp_path), ["file_url", "row_no", "rtt", "worker_id"]
    )
    assert to_sorted_tuples(records_df) == [
        (url(1), 0, 0.5, None),
        (url(1), 1, 2.0, None),
    ]


@pytest.mark.parametrize("raw_name", ["a.parquet", "z.parquet"])
def test_reads_table_files_and_raw_files_from_same_directory(spark, tmp_path, raw_name):
    keyed_rows = [{"file_url": url(day), "row_no": 5, "asn": "1"} for day in (1, 2)]
    parquet.write_table(arrow_table("dns_records", keyed_rows), tmp_path / "m.parquet")
    parquet.write_table(pa.table({"as": [2]}), tmp_path / raw_name)
    columns = ["file_url", "row_no", "asn"]
    expected = [
        (f"file:{tmp_path}/{raw_name}", 0, "2"),
        (url(1), 5, "1"),
        (url(2), 5, "1"),
    ]
    assert (
        to_sorted_tuples(read_measurements(spark, str(tmp_path), columns)) == expected
    )
    assert (
        to_sorted_tuples(
            read_measurements(spark, str(tmp_path), columns, dates=[date(2025, 1, 2)])
        )
        == expected[2:]
    )


def test_write_error_is_retried_without_marking_file_as_failed(
    spark, tmp_path, monkeypatch
):
    original_write_chunk = ingest._write_chunk

    def fail_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(errno.ENOSPC, "No space left on device")
        return original_write_chunk(*args)

    monkeypatch.setattr(ingest, "_write_chunk", fail_first_attempt)
    results_df = ingest_contents(
        table(spark, DOWNLOADS_SCHEMA, [(url(1), make_query_name_file("a"))]),
        ChunkStore(spark, str(tmp_path)),
    )
    assert to_sorted_tuples(results_df, "status", "total_rows") == [("ingested", 1)]


def test_io_error_on_read_raises_storage_read_error(monkeypatch):
    class FailingReader(pa.BufferReader):
        def open_input_file(self, path):
            return self

        def read_buffer(self, size):
            raise OSError("The connection was reset")

    monkeypatch.setattr(
        raw_parquet,
        "arrow_path",
        lambda uri: (FailingReader(make_query_name_file("a")), uri),
    )
    with pytest.raises(raw_parquet.StorageReadError), raw_parquet.opened(
        "zone.parquet"
    ):
        pass


def test_ingest_does_not_shuffle_content_column(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    downloads_df = spark.read.parquet(f"{data_dir}/raw_files.parquet")
    plans = []
    original_map_in_arrow = type(downloads_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        if "content" in df.columns:
            plans.append(get_executed_plan(df, capsys))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(downloads_df), "mapInArrow", spy_map_in_arrow)
    ingest_contents(downloads_df, ChunkStore(spark, str(tmp_path)))
    (plan,) = plans
    assert "content" in plan and "content" not in get_plan_below_shuffles(plan)
