"""Ingestion job: download the files listed in an archive and store each as numbered chunks with a manifest.

A chunk store has one folder per measurement file::

    ROOT/zone-1-gz-<hash of the URL>/1.parquet, 2.parquet, ..., manifest.json
                                     1.csv, 2.csv, ..., manifest-csv.json
    ROOT/_begun/zone-1-gz-<hash of the URL>-parquet, ...-csv
    ROOT/_index/source=com/file_date=2025-01-02/<run>.parquet

Manifests are written last and act as commit markers. An interrupted run leaves chunks without a manifest, which the
next run overwrites. ``_begun`` records each file's chunk size before its first chunk is written. A retry never uses a
larger chunk size, so it leaves no stale chunks behind.

``_index`` is a copy of the manifests, partitioned by source and date, that lets readers discover files without listing
their folders. Index entries are written before the manifests, so it covers every stored file even after a failed run.

Spark distributes table rows by chunk, and raw files as chunk-aligned row ranges. Tasks write through Arrow because
Spark's built-in writers cannot control output file names and would change the types of raw columns.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, parquet
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    date_format,
    explode,
    first,
    from_json,
    greatest,
    least,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.functions.expressions import storage_name
from zonesift.operators.chunking import (
    DEFAULT_CHUNK_SIZE,
    ROWS_PER_TASK,
    RecordsWithFileStats,
    compute_file_stats,
)
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import with_join_hint, get_task_count
from zonesift.plans.archive import Selection, build_catalogue
from zonesift.sources import schemas
from zonesift.sources.data_source import get_index_partition_path
from zonesift.sources.files import (
    LISTING_PARALLELISM_CONF,
    arrow_path,
    atomic_output,
    remove_orphaned_temp_files,
    ensure_checkpoint_dir,
    glob_escaped,
    resolve_hadoop_path,
    overriding,
    make_scratch_path,
)
from zonesift.sources.measurements import (
    read_footer_metadata,
    read_index,
    read_stored_files,
)
from zonesift.sources.network import Downloader
from zonesift.sources.raw_parquet import (
    Place,
    UnreadableFile,
    read_manifest_text,
    opened,
    read_row_range,
)
from zonesift.sources.schemas import (
    BEGUN_FOLDER,
    INDEX_FOLDER,
    INDEX_MARKER,
    MANIFEST_NAMES,
    ROW_KEY,
)

log = logging.getLogger(__name__)

WHOLE_FILE = 2**63 - 1

CHUNK_KEY = ("file_url", "chunk_no")
# A task's write result for one part of a file: the chunk and row counts, or an error message.
PART_SCHEMA = (
    "file_url string, formats string, chunksize bigint, columns array<string>, chunk_count bigint, row_count bigint, "
    "error string"
)
_PART_ARROW_TYPE = pa.struct(
    {
        "file_url": pa.utf8(),
        "formats": pa.utf8(),
        "chunksize": pa.int64(),
        "columns": pa.list_(pa.utf8()),
        "chunk_count": pa.int64(),
        "row_count": pa.int64(),
        "error": pa.utf8(),
    }
)

# Skew thresholds: shuffle downloads only if a partition exceeds both this size and this multiple of the per-core mean.
LOPSIDED_BYTES, LOPSIDED_SHARES = 8 << 20, 1.5

# Block size of the CSV reader. Every record must fit in one block.
CSV_BLOCK_BYTES = 16 << 20

# Enforcing a byte limit on Arrow batches means measuring all hundred columns after every row. Setting the maximum
# value disables that check; the row limit still applies.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Layout:
    """Storage layout: the output formats (``parquet``, ``csv`` or both) and the number of rows per chunk."""

    formats: Sequence[str] = ("parquet",)
    chunk_size: int = DEFAULT_CHUNK_SIZE

    def __post_init__(self):
        if not self.formats or not set(self.formats) <= set(MANIFEST_NAMES):
            raise ValueError(
                f"formats must be some of {list(MANIFEST_NAMES)}, not {self.formats!r}"
            )
        if self.chunk_size < 1:
            raise ValueError(
                f"A chunk must hold at least one row, not {self.chunk_size}"
            )


# Chunk store


class ChunkStore:
    """A chunk store located at ``root``. Only one run may write to it at a time.

    Opening a store that has manifests but no index backfills the index, which requires one full directory listing.
    """

    def __init__(self, spark: SparkSession, root: str):
        file_system, begun_dir = resolve_hadoop_path(spark, f"{root}/{BEGUN_FOLDER}")
        self.spark = spark
        self.root = begun_dir.getParent().toString()
        self._run_token = uuid.uuid4().hex
        index_marker = resolve_hadoop_path(
            spark, f"{root}/{INDEX_FOLDER}/{INDEX_MARKER}"
        )[1]
        if not file_system.exists(index_marker):
            if file_system.exists(begun_dir):
                self._index_all_manifests()
            file_system.create(index_marker).close()
        file_system.mkdirs(begun_dir)

    def add(
        self,
        records: DataFrame,
        layout: Layout = Layout(),
        *,
        wanted: DataFrame | None = None,
        origin: str = "source_url",
        run_id: str | None = None,
    ) -> None:
        """Store the files in ``records`` that have no manifest yet, optionally filtered to the URLs in ``wanted``."""
        write_results = self.write_chunks(records, layout, wanted)
        if write_results is not None:
            self.write_manifests(write_results, origin, run_id)

    def add_raw(
        self,
        files: DataFrame,
        layout: Layout = Layout(),
        origin: str = "source_url",
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Store the Parquet files that have no manifest yet, preserving each file's rows and schema.

        ``files`` has one row per ``file_url``, with either the file's ``content`` or its ``path``. If ``wanted`` is
        given, only its URLs are stored. When the pending URLs can be broadcast, content is chunked without a shuffle,
        unless the scan partitions are skewed, as happens in tables with very large row groups.

        Returns the ``error`` for each file that cannot be fully decoded. Such files get no manifest and do not affect
        other files. Storage errors are not reported this way; they fail the task.
        """
        urls = files.select("file_url")
        if wanted is not None:
            urls = urls.join(
                wanted.select("file_url").hint("merge"), "file_url", "left_semi"
            )
        pending_files = files.join(
            with_join_hint(*checkpointed(self._begin(urls, layout))), "file_url"
        )
        if "content" in files.columns:
            splits = pending_files.withColumns(
                {"start": lit(0), "length": lit(WHOLE_FILE)}
            )
            if _is_skewed(files):
                splits = splits.repartition(get_task_count(self.spark), "file_url")
        else:
            last_row = greatest(
                read_footer_metadata(col("path"))["total_rows"] - 1, lit(0)
            )
            splits = (
                pending_files.withColumn(
                    "length", ceil(ROWS_PER_TASK / col("chunksize")) * col("chunksize")
                )
                .withColumn("start", explode(sequence(lit(0), last_row, "length")))
                .repartition(get_task_count(self.spark), "file_url", "start")
            )
        results = splits.mapInArrow(
            partial(_split_raw_files, self.root, self._run_token), PART_SCHEMA
        ).checkpoint()
        self.write_manifests(results, origin, is_raw=True)
        return (
            results.where(col("error").isNotNull())
            .groupBy("file_url")
            .agg(F.min("error").alias("error"))
        )

    def _manifest(self, folder: Column, file_format: Column) -> Column:
        """Read the manifest for a folder and format as a struct, or null if missing. No other manifests are opened."""
        root = self.root

        @arrow_udf("string")
        def read_manifests(folders: pa.Array, formats: pa.Array) -> pa.Array:
            manifest_keys = zip(folders.to_pylist(), formats.to_pylist())
            return pa.array(
                [
                    read_manifest_text(f"{root}/{name}", fmt)
                    for name, fmt in manifest_keys
                ],
                pa.utf8(),
            )

        manifest_json = read_manifests.asNondeterministic()(folder, file_format)
        return from_json(manifest_json, schemas.MANIFEST, {"mode": "FAILFAST"})

    def with_manifests(self, files: DataFrame, formats: Sequence[str]) -> DataFrame:
        """Add a column per format with the manifest of each row's ``file_url``, or null if there is none.

        The cost is independent of the total size of the store.
        """
        manifests = {
            fmt: self._manifest(storage_name("file_url"), lit(fmt)) for fmt in formats
        }
        return files.repartition(
            get_task_count(self.spark), storage_name("file_url")
        ).withColumns(manifests)

    def pending(self, files: DataFrame, formats: Sequence[str]) -> DataFrame:
        """Return the rows of ``files`` whose ``file_url`` is missing a manifest for at least one format."""
        is_stored = least(
            lit(True), *(col(file_format).isNotNull() for file_format in formats)
        )
        return (
            self.with_manifests(files, formats).where(~is_stored).select(files.columns)
        )

    def _begin(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Record chunk sizes and return the pending rows with ``folder``, missing ``formats`` and ``chunksize``."""
        files = df.withColumn("folder", storage_name("file_url")).repartition(
            get_task_count(self.spark), "folder"
        )
        schema = (
            StructType(list(files.schema))
            .add("formats", "string")
            .add("chunksize", "long")
        )
        return files.mapInArrow(
            partial(_record_chunk_sizes, self.root, self._run_token, layout), schema
        )

    def write_chunks(
        self, records: DataFrame, layout: Layout, wanted: DataFrame | None = None
    ) -> DataFrame | None:
        """Run the write phase of :meth:`add`. Returns one row per chunk written, or ``None`` if no file was pending.

        Rows are shuffled once, by chunk, so a large file is written by many tasks. Each chunk has a single writer
        regardless of its size; Spark's sort spills to disk if it does not fit in memory.
        """
        ensure_checkpoint_dir(self.spark)
        file_stats = compute_file_stats(records)
        if wanted is not None:
            file_stats = file_stats.join(
                wanted.select("file_url").hint("merge"), "file_url", "left_semi"
            )
        # Pack each record into a struct so that operators copy it as one value instead of column by column.
        packed = records.select("file_url", "row_no", struct("*").alias("record"))
        pending = RecordsWithFileStats(packed, self._begin(file_stats, layout))
        log.info(
            "%d files with %d rows are still to store in %s",
            pending.file_count,
            pending.row_count,
            self.root,
        )
        if not pending.file_count:
            return None

        chunked = pending.with_chunk_no(
            col("chunksize"), "folder", "formats", "chunksize"
        )
        write_rows = partial(_write_sorted_rows, self.root, self._run_token)
        with overriding(self.spark, {ARROW_BATCH_BYTES: 2**31 - 1}):
            return (
                pending.without_copies(chunked, CHUNK_KEY)
                .mapInArrow(write_rows, PART_SCHEMA)
                .checkpoint()
            )

    def write_manifests(
        self,
        write_results: DataFrame,
        origin: str = "source_url",
        run_id: str | None = None,
        is_raw: bool = False,
    ) -> None:
        """Run the commit phase of :meth:`add`. ``origin`` names the URL field: ``source_url`` or ``original_file``."""
        entries = (
            write_results.groupBy("file_url", "formats", "chunksize")
            .agg(
                F.sum("row_count").alias("total_rows"),
                F.sum("chunk_count").alias("chunk_count"),
                first("columns").alias("columns"),
                F.count("error").alias("errors"),
            )
            .where(col("errors") == 0)
            .withColumns(
                {
                    "folder": storage_name("file_url"),
                    "format": explode(F.split("formats", " ")),
                    "is_raw": lit(is_raw),
                    "created_at": date_format(
                        current_timestamp(), "yyyy-MM-dd HH:mm:ss"
                    ),
                    "run_id": lit(run_id or self._run_token),
                }
            )
            .drop("formats", "errors")
        )
        # The shuffle acts as a stage barrier: no manifest is written until the index is complete.
        indexed = self._indexed(entries).repartition(
            get_task_count(self.spark), "folder"
        )
        written = indexed.mapInArrow(
            partial(_write_manifest_files, self.root, self._run_token, origin),
            "folder string",
        )
        log.info(
            "%d manifests were written to %s", _execute_and_count(written), self.root
        )

    def _indexed(self, entries: DataFrame) -> DataFrame:
        """Pass ``entries`` through, appending them to the index on evaluation. Skewed partitions are split."""
        keyed = entries.withColumn(
            "place",
            regexp_extract("file_url", schemas.SOURCE_DATE_PARTITION_PATTERN, 0),
        )
        rebalanced = keyed.hint("rebalance", "place").drop("place")
        schema = to_arrow_schema(StructType.fromDDL(schemas.MANIFEST_INDEX))
        return rebalanced.mapInArrow(
            partial(_write_index_parts, self.root, self._run_token, schema),
            rebalanced.schema,
        )

    def _index_all_manifests(self) -> None:
        reader = self.spark.read.schema(schemas.MANIFEST).options(
            multiLine=True, mode="FAILFAST"
        )
        with overriding(
            self.spark, {LISTING_PARALLELISM_CONF: get_task_count(self.spark)}
        ):
            manifests = reader.json(
                glob_escaped(self.root),
                recursiveFileLookup=True,
                pathGlobFilter="manifest*.json",
            )
        entries = manifests.withColumn(
            "file_url", coalesce("source_url", "original_file")
        ).drop("chunk_paths")
        count = _execute_and_count(
            self._indexed(entries.withColumn("folder", storage_name("file_url")))
        )
        log.info("%d manifests of %s were indexed", count, self.root)

    def manifests(
        self,
        dates: Collection[date] | None = None,
        sources: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the manifests with ``file_url``, ``folder``, ``source`` and ``file_date``, optionally filtered by
        date and source. Files are discovered through the index; entries without a manifest are dropped.
        """
        entries = read_index(self.spark, self.root, dates)
        if sources is not None:
            entries = entries.where(col("source").isin(*sources))
        keys = ("source", "file_date", "file_url", "folder")
        files = (
            entries.select(*keys, "format")
            .repartition(get_task_count(self.spark), "folder")
            .distinct()
        )
        manifests = files.select(
            *keys, self._manifest(col("folder"), col("format")).alias("manifest")
        )
        return manifests.where(col("manifest").isNotNull()).select(*keys, "manifest.*")

    def measurements(
        self, files: DataFrame, columns: Collection[str] | None = None
    ) -> DataFrame:
        """Read only the stored ``files``, given by ``file_url`` and ``total_rows``, as a measurements table."""
        path = concat(lit(f"{self.root}/"), storage_name("file_url"))
        return read_stored_files(files.withColumn("path", path), columns)

    def read(self, schema: StructType | str, *formats: str) -> DataFrame:
        """Read the ``schema`` columns from all chunks in ``formats``, adding ``format``, ``chunk_no``, ``total_rows``
        and ``chunk_count``. Chunk paths are derived from the manifests, which avoids listing the chunk folders.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        chunks = (
            self.manifests()
            .where(col("format").isin(*formats) & (col("chunk_count") > 0))
            .withColumn("chunk_no", explode(sequence(lit(1), "chunk_count")))
            .select("folder", "format", "chunk_no", "total_rows", "chunk_count")
            .repartition(get_task_count(self.spark), "folder", "format", "chunk_no")
        )
        output_schema = StructType([*schema, *chunks.drop("folder").schema])
        return chunks.mapInArrow(
            partial(_read_chunks, self.root, to_arrow_schema(schema)), output_schema
        )


def _is_skewed(downloads: DataFrame) -> bool:
    """Return whether one partition holds enough of the ``content`` bytes to make its task a straggler."""
    sizes = downloads.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("content")).alias("bytes")
    )
    largest, total = sizes.agg(
        zeroifnull(F.max("bytes")), zeroifnull(F.sum("bytes"))
    ).first()
    return largest > max(
        LOPSIDED_BYTES,
        LOPSIDED_SHARES
        * total
        / downloads.sparkSession.sparkContext.defaultParallelism,
    )


def _execute_and_count(rows: DataFrame) -> int:
    """Evaluate ``rows`` for its side effects and return the row count from the same pass."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"]


# Executor-side helpers for the chunk store


def _record_chunk_sizes(
    root: str, run_token: str, layout: Layout, batches: Batches
) -> Batches:
    """Filter to files missing a manifest, recording for each the smaller of its previous and requested chunk sizes."""
    file_system, base = arrow_path(root)
    for batch in batches:
        missing_formats, sizes = [], []
        for folder in batch["folder"].to_pylist():
            manifests = file_system.get_file_info(
                [f"{base}/{folder}/{MANIFEST_NAMES[fmt]}" for fmt in layout.formats]
            )
            formats = [
                fmt
                for fmt, manifest in zip(layout.formats, manifests)
                if not manifest.is_file
            ]
            marker_paths = [
                f"{base}/{BEGUN_FOLDER}/{folder}-{file_format}"
                for file_format in formats
            ]
            size = layout.chunk_size
            for marker_path in marker_paths:
                with (
                    suppress(FileNotFoundError),
                    file_system.open_input_stream(marker_path) as stream,
                ):
                    size = min(size, int(stream.read()))
            for marker_path in marker_paths:
                with atomic_output(file_system, marker_path, run_token) as stream:
                    stream.write(b"%d" % size)
            missing_formats.append(" ".join(formats))
            sizes.append(size)
        result = batch.append_column("formats", pa.array(missing_formats, pa.utf8()))
        yield result.append_column("chunksize", pa.array(sizes, pa.int64())).filter(
            pc.not_equal(result["formats"], "")
        )


def _runs(batches: Batches, keys: Sequence[str]) -> Batches:
    """Split sorted batches into runs of consecutive rows with equal ``keys``."""
    for batch in batches:
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        starts = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, stop in pairwise([0, *starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _records(rows: pa.RecordBatch, file_format: str) -> pa.RecordBatch:
    """Convert rows to types the format supports. For CSV, encode nested values as JSON and escape non-UTF-8 bytes."""

    def serialize_value(value: object) -> str:
        if isinstance(value, list | dict):
            return json.dumps(value, default=str)
        return (
            value.decode(errors="backslashreplace")
            if isinstance(value, bytes)
            else str(value)
        )

    for index, field in enumerate(rows.schema if file_format == "csv" else ()):
        is_binary = field.type in (
            pa.binary(),
            pa.large_binary(),
        ) or pa.types.is_fixed_size_binary(field.type)
        if (
            is_binary
            or pa.types.is_nested(field.type)
            or isinstance(field.type, pa.BaseExtensionType)
        ):
            serialized = [
                None if value is None else serialize_value(value)
                for value in rows[index].to_pylist()
            ]
            rows = rows.set_column(index, field.name, pa.array(serialized, pa.utf8()))
    return rows


def _write_chunk(
    stem: str, formats: str, run_token: str, batches: Batches, typed: bool = False
) -> int:
    """Stream rows to one file per format and return the row count. ``typed`` preserves Arrow-specific types."""
    file_system, path = arrow_path(stem)
    writer_factories = {
        "parquet": partial(parquet.ParquetWriter, store_schema=typed),
        "csv": csv.CSVWriter,
    }
    writers, row_count = {}, 0
    with ExitStack() as stack:
        for batch in batches:
            row_count += len(batch)
            for file_format in formats.split():
                rows = _records(batch, file_format)
                if file_format not in writers:
                    stream = stack.enter_context(
                        atomic_output(file_system, f"{path}.{file_format}", run_token)
                    )
                    writers[file_format] = stack.enter_context(
                        writer_factories[file_format](stream, rows.schema)
                    )
                writers[file_format].write_batch(rows)
    return row_count


def _write_sorted_rows(root: str, run_token: str, batches: Batches) -> Batches:
    """Write chunk files from rows sorted by chunk key. Each row holds its full measurement in the ``record`` struct."""
    chunks = groupby(
        _runs(batches, CHUNK_KEY),
        lambda run: [run[key][0].as_py() for key in CHUNK_KEY],
    )
    for (file_url, chunk_no), runs in chunks:
        first_run = next(runs)
        folder, formats, size = (
            first_run[column][0].as_py()
            for column in ("folder", "formats", "chunksize")
        )
        records = (
            pa.RecordBatch.from_struct_array(run["record"])
            for run in chain([first_run], runs)
        )
        row_count = _write_chunk(
            f"{root}/{folder}/{chunk_no}", formats, run_token, records
        )
        result = (
            file_url,
            formats,
            size,
            first_run["record"].type.names,
            1,
            row_count,
            None,
        )
        yield pa.RecordBatch.from_struct_array(pa.array([result], _PART_ARROW_TYPE))


def _split_at_chunk_boundaries(
    batches: Batches, position: int, chunk_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(chunk_no, rows)`` pairs split at chunk boundaries. ``position`` is the first row's index in its file."""
    for batch in batches:
        while len(batch):
            rows = batch[: chunk_size - position % chunk_size]
            yield position // chunk_size + 1, rows
            position = position + len(rows)
            batch = batch[len(rows) :]


def _split_raw_files(root: str, run_token: str, batches: Batches) -> Batches:
    """Copy splits (row ranges) of raw files into chunks. Each split starts on a chunk boundary."""
    for split in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        start = split["start"]
        formats = split["formats"]
        size = split["chunksize"]
        columns = None
        row_counts = []
        error_message = None
        try:
            with opened(
                split["content"] if "content" in split else split["path"]
            ) as file:
                columns, has_arrow_schema = (
                    file.schema_arrow.names,
                    b"ARROW:schema" in (file.metadata.metadata or {}),
                )
                slices = _split_at_chunk_boundaries(
                    read_row_range(file, start, start + split["length"]), start, size
                )
                for chunk_no, group in groupby(slices, lambda item: item[0]):
                    stem = f"{root}/{split['folder']}/{chunk_no}"
                    row_counts.append(
                        _write_chunk(
                            stem,
                            formats,
                            run_token,
                            (rows for _, rows in group),
                            has_arrow_schema,
                        )
                    )
        except UnreadableFile as error:
            error_message = str(error)
        result = (
            split["file_url"],
            formats,
            size,
            columns,
            len(row_counts),
            sum(row_counts),
            error_message,
        )
        yield pa.RecordBatch.from_struct_array(pa.array([result], _PART_ARROW_TYPE))


def _write_index_parts(
    root: str, run_token: str, schema: pa.Schema, batches: Batches
) -> Batches:
    """Append each batch to the index as one part file per source/date partition, then yield it unchanged."""
    file_system, base = arrow_path(root)
    for batch in batches:
        entries_by_partition = defaultdict(list)
        for entry in batch.to_pylist():
            partition = Place.of(entry["file_url"])
            entries_by_partition[partition].append(entry | partition._asdict())
        for partition, entries in entries_by_partition.items():
            path = f"{base}/{INDEX_FOLDER}/{get_index_partition_path(partition)}/{run_token}-{uuid.uuid4().hex}.parquet"
            with atomic_output(file_system, path, run_token) as stream:
                parquet.write_table(pa.Table.from_pylist(entries, schema), stream)
        yield batch


def _write_manifest_files(
    root: str, run_token: str, origin: str, batches: Batches
) -> Batches:
    """Write each entry as the manifest for its ``folder`` and ``format``. ``origin`` names the URL field."""
    file_system, base = arrow_path(root)
    for batch in batches:
        for manifest in batch.rename_columns({"file_url": origin}).to_pylist():
            folder, file_format = manifest.pop("folder"), manifest["format"]
            chunk_numbers = range(1, manifest["chunk_count"] + 1)
            manifest["chunk_paths"] = [
                f"{root}/{folder}/{chunk_no}.{file_format}"
                for chunk_no in chunk_numbers
            ]
            with atomic_output(
                file_system, f"{base}/{folder}/{MANIFEST_NAMES[file_format]}", run_token
            ) as stream:
                stream.write(json.dumps(manifest, indent=2).encode())
            remove_orphaned_temp_files(file_system, f"{base}/{folder}", run_token)
        yield batch.select(["folder"])


def _read_chunks(root: str, schema: pa.Schema, batches: Batches) -> Batches:
    """Read the ``schema`` columns from each chunk and append the chunk's metadata columns, except ``folder``."""
    # Strings are always quoted on write, so only an unquoted empty field is null.
    convert_options = csv.ConvertOptions(
        column_types=schema,
        include_columns=schema.names,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    read_options = csv.ReadOptions(use_threads=False, block_size=CSV_BLOCK_BYTES)

    def read_chunk(uri: str) -> Batches:
        if uri.endswith(".csv"):
            file_system, path = arrow_path(uri)
            with file_system.open_input_stream(path) as stream:
                yield from csv.open_csv(
                    stream,
                    read_options,
                    csv.ParseOptions(newlines_in_values=True),
                    convert_options,
                )
        else:
            with opened(uri) as file:
                yield from read_row_range(file, 0, WHOLE_FILE, schema.names)

    for batch in batches:
        metadata = batch.drop_columns("folder")
        for i, chunk in enumerate(batch.to_pylist()):
            for rows in read_chunk(
                f"{root}/{chunk['folder']}/{chunk['chunk_no']}.{chunk['format']}"
            ):
                columns = (
                    rows.select(schema.names).cast(schema).columns
                    + metadata.take(np.full(len(rows), i)).columns
                )
                yield pa.record_batch(columns, schema.names + metadata.column_names)


# Ingestion from a table, from disk, or directly from the archive


def _get_ingest_outcomes(
    files: DataFrame, store: ChunkStore, layout: Layout
) -> DataFrame:
    """Return each ``file_url`` with its ``status`` and manifest statistics, which are zero if it has no manifest.

    A file is ``ingested`` if it has a manifest, else ``failed`` if it has an ``error``, else ``missing``.
    """
    manifest = col(layout.formats[0])
    error = col("error")
    status = (
        when(manifest.isNotNull(), "ingested")
        .when(error.isNull(), "missing")
        .otherwise("failed")
    )
    return store.with_manifests(files, layout.formats[:1]).select(
        "file_url",
        status.alias("status"),
        *(
            zeroifnull(manifest[field]).alias(field)
            for field in ("total_rows", "chunk_count", "chunksize")
        ),
        when(manifest.isNull(), error).alias("error"),
    )


def ingest_from_table(
    pages: DataFrame,
    records: DataFrame,
    store: ChunkStore,
    selection: Selection = Selection(),
    layout: Layout = Layout(),
) -> DataFrame:
    """Ingest the selected files in a listing, reading their rows from ``records``. Returns the outcome per file."""
    ensure_checkpoint_dir(store.spark)
    file_urls = (
        build_catalogue(pages, selection).select("file_url").distinct().checkpoint()
    )
    store.add(records, layout, wanted=file_urls)
    return _get_ingest_outcomes(
        file_urls.withColumn("error", lit(None).cast("string")), store, layout
    )


def ingest_contents(
    downloads: DataFrame,
    store: ChunkStore,
    layout: Layout = Layout(),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Ingest files from a table with ``file_url`` and ``content`` columns. Returns the outcome per file.

    If ``wanted`` is given, its ``file_url`` column determines which files are ingested and reported.
    """
    ensure_checkpoint_dir(store.spark)
    file_urls = (
        (downloads if wanted is None else wanted)
        .select("file_url")
        .distinct()
        .checkpoint()
    )
    failures = store.add_raw(
        downloads.select("file_url", "content"), layout, wanted=file_urls
    )
    return _get_ingest_outcomes(
        file_urls.join(failures, "file_url", "left"), store, layout
    )


def ingest_from_disk(
    path: str, store: ChunkStore, layout: Layout = Layout()
) -> DataFrame:
    """Ingest the Parquet files at or under ``path`` that are not yet stored. Returns the outcome per file."""
    ensure_checkpoint_dir(store.spark)
    source_files = (
        store.spark.read.load(
            glob_escaped(path),
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        .where(~col("path").startswith(f"{store.root}/"))
        .select("path", col("path").alias("file_url"))
        .checkpoint()
    )
    failures = store.add_raw(source_files, layout, "original_file")
    return _get_ingest_outcomes(
        source_files.join(failures, "file_url", "left"), store, layout
    )


def convert_to_csv(
    spark: SparkSession, parquet_file: str, csv_file: str | None = None
) -> str:
    """Convert a Parquet file to one CSV, by default in the same folder, and return its path. Skip if the CSV exists."""
    csv_file = csv_file or f"{parquet_file.removesuffix('.parquet')}.csv"
    file_system, target_path = resolve_hadoop_path(spark, csv_file)
    source_uri = resolve_hadoop_path(spark, parquet_file)[1].toString()
    target_uri = target_path.toString()

    def convert(batches: Batches) -> Batches:
        source_fs, source_path = arrow_path(source_uri)
        with (
            parquet.ParquetFile(source_path, filesystem=source_fs) as file,
            atomic_output(*arrow_path(target_uri), uuid.uuid4().hex) as stream,
            csv.CSVWriter(
                stream,
                _records(
                    pa.RecordBatch.from_pylist([], file.schema_arrow), "csv"
                ).schema,
            ) as writer,
        ):
            for rows in read_row_range(file, 0, WHOLE_FILE):
                writer.write_batch(_records(rows, "csv"))
        yield from batches

    if not file_system.exists(target_path):
        listing = spark.read.load(glob_escaped(parquet_file), "binaryFile").select(
            "path"
        )
        listing.mapInArrow(convert, listing.schema).count()
    return csv_file


def download_files(
    file_urls: DataFrame, landing: str, downloader: Downloader
) -> DataFrame:
    """Download each distinct ``file_url`` to ``landing``, one task per connection, and return the status per file.

    ``status`` is ``downloaded``, ``present`` (from an earlier run), ``failed`` or ``stopped``. A file appears under
    its ``file_name`` only once it is complete, so a rerun downloads only the missing files.
    """
    spark = file_urls.sparkSession
    ensure_checkpoint_dir(spark)
    file_system, landing_path = resolve_hadoop_path(spark, landing)
    file_system.mkdirs(landing_path)
    folder = landing_path.toString()
    run_token = uuid.uuid4().hex

    @arrow_udf("struct<status: string, bytes: bigint, error: string>")
    def fetch(urls: pa.Array, names: pa.Array) -> pa.Array:
        files = zip(urls.to_pylist(), names.to_pylist())
        transfers = [
            downloader.fetch(url, f"{folder}/{name}", run_token) for url, name in files
        ]
        return pa.array(
            transfers,
            pa.struct({"status": pa.utf8(), "bytes": pa.int64(), "error": pa.utf8()}),
        )

    return (
        file_urls.select("file_url")
        .distinct()
        .withColumn("file_name", concat(storage_name("file_url"), lit(".parquet")))
        .repartition(downloader.connections or get_task_count(spark), "file_name")
        .withColumn("transfer", fetch.asNondeterministic()("file_url", "file_name"))
        .select("file_url", "transfer.*", "file_name")
        .checkpoint()
    )


def ingest_from_archive(
    pages: DataFrame,
    downloader: Downloader,
    store: ChunkStore,
    selection: Selection = Selection(),
    layout: Layout = Layout(),
    landing: str | None = None,
) -> DataFrame:
    """Download and ingest the selected files in a listing that are not yet stored. Returns the outcome per file.

    Downloads are kept in ``landing`` if given. Otherwise they go to a temporary folder that is deleted afterwards.
    """
    spark = store.spark
    if landing is None:
        file_system, temp_dir = resolve_hadoop_path(
            spark, make_scratch_path(spark, "landing")
        )
        file_system.mkdirs(temp_dir)
        try:
            return ingest_from_archive(
                pages, downloader, store, selection, layout, temp_dir.toString()
            )
        finally:
            file_system.delete(temp_dir, True)

    ensure_checkpoint_dir(spark)
    file_urls = (
        build_catalogue(pages, selection).select("file_url").distinct().checkpoint()
    )
    transfers = download_files(
        store.pending(file_urls, layout.formats), landing, downloader
    )
    downloaded_files = (
        spark.read.load(glob_escaped(landing), "binaryFile", pathGlobFilter="*.parquet")
        .select("path", "_metadata.file_name")
        .join(transfers.select("file_name", "file_url"), "file_name")
    )
    decode_errors = store.add_raw(downloaded_files, layout)
    failures = transfers.select("file_url", "error").unionByName(decode_errors).dropna()
    return _get_ingest_outcomes(
        file_urls.join(failures, "file_url", "left"), store, layout
    )


# Named queries. Each runs a job on a new store, using the measurements' own schema, and reports the result.


def ingest_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every listed file as Parquet chunks and return each file's status and manifest counts."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    return ingest_from_table(pages, records, store).select(
        "file_url", "status", "total_rows", "chunk_count"
    )


def ingest_day_with_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one date from two sources as Parquet and CSV chunks, then read back each chunk's row count and range."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    layout = Layout(formats=("parquet", "csv"))
    selection = Selection(date="2024-12-29", sources=("source=test", "source=xa"))
    ingest_from_table(pages, records, store, selection, layout)
    chunks = store.read(records.select(*ROW_KEY).schema, *layout.formats).groupBy(
        "file_url", "format", "chunk_no"
    )
    return chunks.agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def ingest_first_days_unchunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first two listed days of each month as one chunk per file and return the manifest statistics."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    outcomes = ingest_from_table(
        pages, records, store, Selection(max_days=2), Layout(chunk_size=WHOLE_FILE)
    )
    return outcomes.where(col("status") == "ingested").select(
        "file_url", "total_rows", "chunk_count", "chunksize"
    )


def rechunk_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every stored file into 1000-row chunks, then read back per-chunk statistics and manifest totals."""
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    store.add(records, Layout(chunk_size=1000), origin="original_file")
    chunks = store.read(
        records.select(*ROW_KEY, "query_name").schema, "parquet"
    ).groupBy("file_url", "chunk_no")
    return chunks.agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        min_by("query_name", "row_no").alias("first_query_name"),
        F.max("total_rows").alias("total_rows"),
        F.max("chunk_count").alias("chunk_count"),
    )


def export_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored file as CSV chunks, then read back per-chunk statistics to check that strings round-trip."""
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    store.add(records, Layout(formats=("csv",)), origin="original_file")
    rows = store.read(
        records.select("file_url", "txt_text", "soa_serial").schema, "csv"
    )
    return rows.groupBy("file_url", "chunk_no").agg(
        F.count("*").alias("row_count"),
        count_if(col("txt_text") != "").alias("txt_rows"),
        zeroifnull(F.sum(length("txt_text"))).alias("txt_chars"),
        F.max("soa_serial").alias("max_soa_serial"),
    )


def export_csv_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored file as a single CSV, rerun to exercise idempotency, then read back the records."""
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")

    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    for _ in range(2):
        store.add(
            records,
            Layout(formats=("csv",), chunk_size=WHOLE_FILE),
            origin="original_file",
        )
    columns = (
        "query_name",
        "timestamp_ms",
        "status_code",
        "ip4_address",
        "txt_text",
        "soa_serial",
    )
    rows = store.read(records.select(*ROW_KEY, *columns).schema, "csv")
    return rows.select(*ROW_KEY, *columns).replace("", None, list(columns))
