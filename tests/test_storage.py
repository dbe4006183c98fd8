"""Tests for chunk stores, date-partitioned storage and validation."""

import csv
import json
import os
import random
from datetime import date
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql.functions import col, substring_index

from tests.odd_rows import TEXTS
from tests.support import assert_same_table, get_executed_plan, table, to_sorted_tuples
from zonesift.operators import chunking
from zonesift.operators.chunking import RecordsWithFileStats, compute_file_stats
from zonesift.plans import ingest
from zonesift.plans.ingest import WHOLE_FILE, ChunkStore, Layout, ingest_from_disk
from zonesift.plans.storage import validate_and_quarantine, read_by_date, write_by_date
from zonesift.sources import files

SCHEMA = "file_url string, row_no bigint, text string"


def make_rows(url: str, row_numbers) -> list[tuple]:
    return [
        (url, row_no, [*TEXTS, None][row_no % (len(TEXTS) + 1)])
        for row_no in row_numbers
    ]


def load_manifests(root: Path, name: str = "manifest.json") -> dict[str, dict]:
    manifests = (json.loads(path.read_text()) for path in root.glob(f"*/{name}"))
    return {
        manifest.get("source_url") or manifest["original_file"]: manifest
        for manifest in manifests
    }


def load_chunks(manifest: dict) -> list[pa.Table]:
    return [
        parquet.read_table(path.removeprefix("file:"))
        for path in manifest["chunk_paths"]
    ]


def snapshot_mtimes(root: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


@pytest.mark.parametrize(
    "row_numbers",
    [range(5, 30), range(-40_000, 60_000, 4_000), [-(2**63), 0, 2**63 - 1]],
    ids=["dense", "gaps", "extremes"],
)
def test_chunks_contain_consecutive_deduplicated_rows(spark, tmp_path, row_numbers):
    row_numbers_by_url = {
        "https://a.test/1/zone.parquet": row_numbers,
        "https://a.test/2/zone.parquet": range(7),
    }
    input_rows = [
        row
        for url, numbers in row_numbers_by_url.items()
        for row in 2 * make_rows(url, numbers)
    ]
    random.Random(4).shuffle(input_rows)
    ChunkStore(spark, str(tmp_path)).add(
        table(spark, SCHEMA, input_rows), Layout(chunk_size=7)
    )

    manifests = load_manifests(tmp_path)
    for url, numbers in row_numbers_by_url.items():
        stored_chunks = [
            tuple(tuple(row.values()) for row in chunk.to_pylist())
            for chunk in load_chunks(manifests[url])
        ]
        assert stored_chunks == list(batched(make_rows(url, numbers), 7))
        manifest_stats = [
            manifests[url][key] for key in ("total_rows", "chunk_count", "chunksize")
        ]
        assert manifest_stats == [len(numbers), len(stored_chunks), 7]
    chunk_names = [f"{chunk_no}.parquet" for chunk_no in range(1, 5)]
    assert {path.name for path in tmp_path.glob("zone-*/*")} <= {
        "manifest.json",
        *chunk_names,
    }


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    records_with_stats = RecordsWithFileStats(
        table(spark, SCHEMA, make_rows("f", [0, 1, 2] + [1] * 5000))
    )
    assert records_with_stats.is_flooded
    assert to_sorted_tuples(
        records_with_stats.with_chunk_no(2), "row_no", "chunk_no"
    ) == [(0, 1), (1, 1), (2, 2)]


@pytest.mark.parametrize("are_few", [True, False])
def test_unselected_files_are_filtered_by_pushdown_or_semi_join(
    spark, tmp_path, capsys, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr(chunking, "NAMED_FILES", 0)
    table(
        spark, SCHEMA, make_rows("done", [0, 1]) + make_rows("pending", [0, 1])
    ).write.parquet(f"{tmp_path}/records")
    records_df = spark.read.parquet(f"{tmp_path}/records")
    records_with_stats = RecordsWithFileStats(
        records_df, compute_file_stats(records_df).where("file_url = 'pending'")
    )
    assert to_sorted_tuples(records_with_stats.records, "file_url", "row_no") == [
        ("pending", 0),
        ("pending", 1),
    ]
    plan = get_executed_plan(records_with_stats.records.select("*"), capsys)
    assert (
        ("LeftSemi" not in plan and "EqualTo(file_url,pending)" in plan)
        if are_few
        else "LeftSemi" in plan
    )


def test_round_trip_preserves_columns_and_types(spark, data_dir, duck, tmp_path):
    records_df = spark.read.parquet(f"{data_dir}/dns_records.parquet")
    store = ChunkStore(spark, str(tmp_path / "odd [name] 100%"))
    store.add(records_df, Layout(("parquet", "csv"), 500))
    expected = duck.sql("SELECT DISTINCT * FROM dns_records").to_arrow_table()
    for file_format in ("parquet", "csv"):
        assert_same_table(
            store.read(records_df.schema, file_format)
            .toArrow()
            .select(records_df.columns),
            expected,
        )


def test_whole_file_layout_writes_rows_in_order(spark, tmp_path):
    rows = make_rows("big", range(40_000))
    ChunkStore(spark, str(tmp_path)).add(
        table(spark, SCHEMA, rows[::-1] + rows[:99]),
        Layout(("parquet", "csv"), WHOLE_FILE),
    )
    (chunk,) = load_chunks(load_manifests(tmp_path)["big"])
    assert chunk["row_no"].to_pylist() == list(range(40_000))
    (path,) = load_manifests(tmp_path, "manifest-csv.json")["big"]["chunk_paths"]
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [chunk.column_names] + [
            [url, str(row_no), value or ""] for url, row_no, value in rows
        ]


def test_interrupted_run_resumes_without_rewriting_completed_files(spark, tmp_path):
    records_df = table(
        spark, SCHEMA, make_rows("done", range(5)) + make_rows("stopped", range(5))
    )
    store = ChunkStore(spark, str(tmp_path))
    layout = Layout(chunk_size=2)
    store.add(records_df.where(col("file_url") == "done"), layout)
    initial_mtimes = snapshot_mtimes(tmp_path)

    store.write_chunks(records_df, Layout(chunk_size=1))
    assert list(load_manifests(tmp_path)) == ["done"]
    assert to_sorted_tuples(
        store.read(SCHEMA, "parquet").select("file_url").distinct()
    ) == [("done",)]

    store.add(records_df, layout)
    assert to_sorted_tuples(
        store.read(SCHEMA, "parquet"), *records_df.columns
    ) == to_sorted_tuples(records_df)
    assert to_sorted_tuples(
        spark.read.parquet(f"{store.root}/*/*.parquet")
    ) == to_sorted_tuples(records_df)
    assert load_manifests(tmp_path)["stopped"]["chunksize"] == 1
    final_mtimes = snapshot_mtimes(tmp_path)
    assert initial_mtimes.items() <= final_mtimes.items()
    store.add(records_df, layout)
    assert snapshot_mtimes(tmp_path) == final_mtimes


def test_failed_write_tasks_are_retried_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    original_records_fn = ingest._records
    crash_marker = tmp_path / "deaths"

    def crash_on_first_attempt(batch, file_format):
        if (
            TaskContext.get().attemptNumber() == 0
            and batch.num_rows
            and batch["row_no"][0].as_py() >= 40
        ):
            crash_marker.touch()
            os._exit(1)
        return original_records_fn(batch, file_format)

    monkeypatch.setattr(ingest, "_records", crash_on_first_attempt)
    records_df = table(spark, SCHEMA, make_rows("f", range(80)))
    store = ChunkStore(spark, str(tmp_path / "store"))
    store.add(records_df, Layout(chunk_size=2))
    assert crash_marker.exists()
    assert to_sorted_tuples(
        spark.read.parquet(f"{store.root}/*/*.parquet"), *records_df.columns
    ) == to_sorted_tuples(records_df)
    assert len(list(tmp_path.glob("store/f-*/*"))) == 40 + 1


def test_chunk_store_restores_session_config(spark, tmp_path):
    conf_keys = (ingest.ARROW_BATCH_BYTES, ingest.LISTING_PARALLELISM_CONF)
    original_values = list(map(spark.conf.get, conf_keys))
    store = ChunkStore(spark, str(tmp_path))
    store.add(table(spark, SCHEMA, make_rows("f", range(3))))
    assert store.read(SCHEMA, "parquet").count() == 3
    assert list(map(spark.conf.get, conf_keys)) == original_values


def test_csv_is_backfilled_for_parquet_only_files(spark, tmp_path):
    records_df = table(spark, SCHEMA, make_rows("f", range(3)))
    store = ChunkStore(spark, str(tmp_path))
    store.add(records_df)
    initial_mtimes = snapshot_mtimes(tmp_path)
    store.add(records_df, Layout(("parquet", "csv")))
    (chunk_dir,) = tmp_path.glob("f-*")
    written_files = {
        path.name
        for path, _ in snapshot_mtimes(tmp_path).items() - initial_mtimes.items()
    }
    (index_part,) = set(tmp_path.glob("_index/*/*/*.parquet")) - initial_mtimes.keys()
    assert written_files == {
        "1.csv",
        "manifest-csv.json",
        f"{chunk_dir.name}-csv",
        index_part.name,
    }


def test_ingest_from_disk_preserves_per_file_schemas_and_isolates_failures(
    spark, tmp_path
):
    sources = {
        "a [1].parquet": pa.table(
            {"as": ["x", None, "z"], "timestamp": pa.array([1, 2, None], pa.int16())}
        ),
        "b.parquet": pa.table({"as": [1.5], "nested": [[1, 2]]}),
        "c.parquet": pa.table(
            {
                "as": pa.array([7], pa.uint32()),
                "timestamp": pa.array([1], pa.timestamp("ns")),
            }
        ),
        "empty.parquet": pa.table({"as": pa.array([], pa.string())}),
        "damaged.parquet": pa.table({"as": [str(number) for number in range(5000)]}),
    }
    for name, content in sources.items():
        parquet.write_table(content, tmp_path / name, row_group_size=2500)
    # Deliberately corrupt two files: one has no footer, and the other has invalid bytes in its second row group.
    (tmp_path / "junk.parquet").write_text("not a Parquet file")
    with (tmp_path / "damaged.parquet").open("r+b") as corrupt_file:
        corrupt_file.seek(
            parquet.read_metadata(corrupt_file.name)
            .row_group(1)
            .column(0)
            .dictionary_page_offset
        )
        corrupt_file.write(b"\xff" * 200)

    results_df = ingest_from_disk(
        str(tmp_path),
        ChunkStore(spark, str(tmp_path / "store")),
        Layout(("parquet", "csv"), 2000),
    )
    assert to_sorted_tuples(
        results_df, substring_index("file_url", "/", -1), "status", "total_rows"
    ) == [
        ("a [1].parquet", "ingested", 3),
        ("b.parquet", "ingested", 1),
        ("c.parquet", "ingested", 1),
        ("damaged.parquet", "failed", 0),
        ("empty.parquet", "ingested", 0),
        ("junk.parquet", "failed", 0),
    ]
    for source_url, manifest in load_manifests(tmp_path / "store").items():
        source = parquet.read_table(source_url.removeprefix("file:"))
        assert pa.concat_tables([source[:0], *load_chunks(manifest)]).equals(source)


@pytest.mark.parametrize(
    "settings", [{"chunk_size": 0}, {"formats": ()}, {"formats": ("xlsx",)}]
)
def test_layout_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Layout(**settings)


def test_failed_write_leaves_no_files_and_cleanup_keeps_other_runs_temp_files(tmp_path):
    file_system, directory = files.arrow_path(f"file:{tmp_path}")
    with pytest.raises(RuntimeError), files.atomic_output(
        file_system, f"{directory}/1.csv", "mine"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
    for name in (".draft-mine-1", ".draft-theirs-1", "1.csv"):
        (tmp_path / name).touch()
    files.remove_orphaned_temp_files(file_system, directory, "mine")
    assert {path.name for path in tmp_path.iterdir()} == {".draft-theirs-1", "1.csv"}


def test_read_by_date_prunes_partitions(spark, tmp_path):
    urls = [
        f"h/source={source}/year=2025/month=01/day=0{day}/f"
        for source in "ab"
        for day in (1, 2)
    ] + ["elsewhere"]
    root = tmp_path / "store"
    write_by_date(
        table(
            spark, SCHEMA, [row for url in urls for row in make_rows(url, [0, 0, 1])]
        ),
        str(root),
    )
    schema = spark.read.parquet(str(root)).schema
    for part_file in [
        *root.glob("source=b/**/*.parquet"),
        *root.glob("**/day=01/*.parquet"),
    ]:
        # Corrupt the file so that the read fails if its partition is not pruned.
        part_file.write_text("unreadable")
    result_df = read_by_date(spark, str(root), schema, date(2025, 1, 2), ["a"])
    assert to_sorted_tuples(result_df, "source", "month", "day", "row_no") == [
        ("a", "01", "02", 0),
        ("a", "01", "02", 1),
    ]


def test_every_record_is_accepted_or_quarantined(spark, data_dir, duck, tmp_path):
    rejected_df = validate_and_quarantine(
        spark.read.parquet(f"{data_dir}/dns_records.parquet"), str(tmp_path)
    )
    combined_df = spark.read.parquet(str(tmp_path / "accepted")).unionByName(
        rejected_df.drop("reasons")
    )
    assert_same_table(
        combined_df.toArrow(),
        duck.sql("SELECT DISTINCT * FROM dns_records").to_arrow_table(),
    )


def test_validation_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="query_name, query_type"):
        validate_and_quarantine(table(spark, SCHEMA, []), str(tmp_path))
