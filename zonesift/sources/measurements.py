"""Readers for DNS measurements in the three supported storage layouts.

A *table* has ``file_url``, ``row_no`` and the types in ``schemas.DNS_RECORDS``, and Spark reads it natively.
*Raw files* are stored as published by an archive: they lack those two columns, name three others differently, and have
schema drift between files. A *chunk store* holds either kind in numbered chunks, which become visible only once they
are listed in a manifest.

Spark uses one schema per scan and does not support some raw types, so raw files and chunk stores are read through
:mod:`zonesift.sources.data_source`. Spark cannot push column pruning down to it, so jobs list the columns they need.
"""

import posixpath
from collections.abc import Collection, Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.functions.expressions import folder_date
from zonesift.operators.chunking import ROWS_PER_TASK
from zonesift.operators.names import NAME_COLUMNS
from zonesift.operators.skew import get_task_count
from zonesift.sources import data_source, schemas
from zonesift.sources.data_source import BYTES_PER_ROW
from zonesift.sources.files import (
    LISTING_PARALLELISM_CONF,
    glob_escaped,
    resolve_hadoop_path,
    glob_paths,
    overriding,
)
from zonesift.sources.raw_parquet import (
    FileSplit,
    UnreadableFile,
    opened,
    read_split,
    read_row_range,
    align_to_row_groups,
)
from zonesift.sources.schemas import (
    BEGUN_FOLDER,
    INDEX_FOLDER,
    RAW_COLUMN_NAMES,
    ROW_KEY,
    SOURCE_PARTITION_PATTERN,
    build_measurement_schema,
)

# Approximate input size limit per micro-batch, which bounds the work lost on failure.
MAX_BYTES_PER_BATCH = 64 << 30
# A manifest's size does not reflect the size of its chunks, so chunk stores are rate-limited by file count.
MAX_MANIFESTS_PER_BATCH = 256
# When streaming raw files, an unreadable file produces a single row with only this column populated.
REJECTED = "rejected"
REJECTED_SCHEMA = "file_url string, error string"
FILE_VALIDATION_SCHEMA = "path string, file_url string, pieces int, total_rows bigint, columns array<string>, error string"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

Batches = Iterator[pa.RecordBatch]


def read_measurements(
    spark: SparkSession,
    path: str,
    columns: Collection[str] | None = None,
    *,
    dates: Collection[date] | None = None,
    sources: Collection[str] | None = None,
) -> DataFrame:
    """Read measurements at or under ``path`` using the table schema. Raise ``FileNotFoundError`` if no files exist.

    ``columns`` may include table columns and ``file_date``; no others are decoded. A column is null for files that lack
    it. Except for the four name columns, a column missing from every file is omitted so that jobs requiring it fail.

    ``dates`` and ``sources`` filter on the partition values in each file's URL. For raw files and chunk stores,
    non-matching files are pruned without being opened.
    """
    requested_schema = build_measurement_schema(columns, with_place=columns is not None)
    filters = {
        name: values
        for name, values in (("source", sources), ("file_date", dates))
        if values is not None
    }
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    is_file = file_system.isFile(hadoop_path)
    in_store = not is_file and _is_store(spark, glob_escaped(path))
    column_names = [field.split()[0] for field in requested_schema.split(", ")]
    available = {*ROW_KEY, *NAME_COLUMNS, "file_date"}

    if not in_store and (table_columns := _get_table_columns(spark, path, is_file)):
        column_names = [
            name for name in column_names if name in available.union(table_columns)
        ]
        if not filters and "file_date" not in column_names:
            return spark.read.schema(build_measurement_schema(column_names)).parquet(
                glob_escaped(path)
            )
        table_df = spark.read.schema(
            build_measurement_schema({*column_names, "file_url"} - {"file_date"})
        ).parquet(glob_escaped(path))
        url = col("file_url")
        records_df = table_df.withColumns(
            {
                "source": regexp_extract(url, SOURCE_PARTITION_PATTERN, 1),
                "file_date": folder_date(url),
            }
        )
        column_names += [
            column for column in schemas.PARTITION_COLUMNS if column in table_df.columns
        ]
    else:
        files_df = (
            read_index(spark, path) if in_store else _read_raw_footers(spark, path)
        )
        if not available.issuperset(column_names):
            available |= set(
                files_df.select(explode("columns").alias("name"))
                .agg(collect_set("name"))
                .first()[0]
            )
            column_names = [
                name
                for name in column_names
                if name in available or RAW_COLUMN_NAMES.get(name) in available
            ]
        data_source.register(spark)
        reader = spark.read.format(data_source.FORMAT).options(
            tasks=get_task_count(spark), rows_per_task=ROWS_PER_TASK
        )
        records_df = reader.load(
            hadoop_path.toString(), columns=",".join([*column_names, *filters])
        )

    for name, values in filters.items():
        records_df = records_df.where(col(name).isin(*values))
    # The no-op date_add blocks pushdown of later filters, since the data source must be loaded once per filter.
    return records_df.select(
        *(
            date_add(name, 0).alias(name) if name == "file_date" else name
            for name in column_names
        )
    )


def read_index(
    spark: SparkSession, root: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Read a chunk store's manifest index. If ``dates`` is given, only those partitions are listed.

    Each entry is written just before its manifest, so an interrupted run may leave an orphaned entry, and a reprocessed
    file has multiple entries.
    """
    index_path = f"{glob_escaped(root)}/{INDEX_FOLDER}"
    date_glob = "" if dates is None else f"/file_date={{{','.join(map(str, dates))}}}"
    with overriding(spark, {LISTING_PARALLELISM_CONF: get_task_count(spark)}):
        partition_paths = map(
            glob_escaped, glob_paths(spark, f"{index_path}/source=*{date_glob}")
        )
        return spark.read.schema(schemas.MANIFEST_INDEX).parquet(
            *partition_paths, recursiveFileLookup=True
        )


def _is_store(spark: SparkSession, pattern: str) -> bool:
    return bool(glob_paths(spark, f"{pattern}/{BEGUN_FOLDER}"))


def _get_table_columns(spark: SparkSession, path: str, is_file: bool) -> list[str]:
    """Return the columns of the table at ``path``, or an empty list if any of its files is raw."""
    try:
        columns = spark.read.parquet(glob_escaped(path)).columns
        if not set(ROW_KEY) <= set(columns):
            return []
        if is_file:
            return columns
        # Schema inference reads only one footer. The other footers' statistics rule out null keys without reading rows.
        keys_df = spark.read.schema(build_measurement_schema(ROW_KEY)).parquet(
            glob_escaped(path), recursiveFileLookup=True
        )
        return (
            []
            if keys_df.where("file_url IS NULL OR row_no IS NULL").count()
            else columns
        )
    except (AnalysisException, SparkRuntimeException) as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No measurement files at {path}") from error
        # The files are in subdirectories or use types found only in raw files.
        return []
    except Py4JJavaError:
        # Spark cannot open one of the files. Fall back to the data source, which reads it or fails with the cause.
        return []


def _read_raw_footers(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read the footer metadata of the files at or under ``path``."""
    files_df = spark.read.load(
        glob_escaped(path),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(f"No measurement files at {path}")
    return files_df.select(inline(array(read_footer_metadata(col("path")))))


def read_footer_metadata(path: Column) -> Column:
    """Return a struct of a Parquet file's ``total_rows`` and ``columns``, or ``(0, [])`` for an unreadable footer."""

    @arrow_udf("struct<total_rows: bigint, columns: array<string>>")
    def read_footers(paths: pa.Array) -> pa.Array:
        footers = []
        for file_path in paths.to_pylist():
            try:
                with opened(file_path) as file:
                    footers.append((file.metadata.num_rows, file.schema_arrow.names))
            except UnreadableFile:
                footers.append((0, []))
        return pa.array(
            footers,
            pa.struct({"total_rows": pa.int64(), "columns": pa.list_(pa.utf8())}),
        )

    return read_footers(path)


# Readers for files listed in a DataFrame, such as a micro-batch


def validate_files(files_df: DataFrame) -> DataFrame:
    """Fully decode each ``(path, file_url, length)`` and return its ``total_rows`` and ``columns``, or its ``error``.

    Large files are split across tasks. The results are merged without an aggregation, which would be stateful in a
    streaming query.
    """
    num_tasks = get_task_count(files_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(FILE_VALIDATION_SCHEMA))
    num_splits = ceil(col("length") / (BYTES_PER_ROW * ROWS_PER_TASK))
    results_df = _distribute_splits(files_df, num_splits, in_store=False).mapInArrow(
        partial(_validate_splits, schema), FILE_VALIDATION_SCHEMA
    )
    return results_df.repartition(num_tasks, "path").mapInArrow(
        partial(_merge_validation_results, schema), FILE_VALIDATION_SCHEMA
    )


def read_validated_files(
    files_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Read the files returned by :func:`validate_files`. An invalid file yields only a single :data:`REJECTED` row."""
    schema = StructType.fromDDL(build_measurement_schema(columns)).add(
        REJECTED, StructType.fromDDL(REJECTED_SCHEMA)
    )
    splits_df = _distribute_splits(
        files_df, when(col("error").isNull(), col("pieces")), False, "error"
    )
    return splits_df.mapInArrow(partial(_read_splits, to_arrow_schema(schema)), schema)


def read_stored_files(
    files_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Read files from a chunk store, given their ``path``, ``file_url`` and ``total_rows``."""
    schema = StructType.fromDDL(build_measurement_schema(columns))
    splits_df = _distribute_splits(
        files_df, ceil(col("total_rows") / ROWS_PER_TASK), in_store=True
    )
    return splits_df.mapInArrow(partial(_read_splits, to_arrow_schema(schema)), schema)


def _distribute_splits(
    files_df: DataFrame, pieces: Column, in_store: bool, *keep: str
) -> DataFrame:
    split_counts_df = files_df.withColumns(
        {"in_store": lit(in_store), "pieces": greatest(pieces, lit(1)).cast("int")}
    )
    splits_df = split_counts_df.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    return splits_df.select(*FileSplit._fields, *keep).repartition(
        get_task_count(files_df.sparkSession), "path", "piece"
    )


def _validate_splits(schema: pa.Schema, batches: Batches) -> Batches:
    def validate_split(split: dict) -> dict:
        try:
            with opened(split["path"]) as file:
                split_batches = read_row_range(
                    file,
                    *align_to_row_groups(
                        file, FileSplit(**split).share(file.metadata.num_rows)
                    ),
                )
                return split | {
                    "total_rows": sum(map(len, split_batches)),
                    "columns": file.schema_arrow.names,
                }
        except UnreadableFile as error:
            return split | {"total_rows": 0, "error": str(error)}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(validate_split, batch.to_pylist())), schema
        )


def _merge_validation_results(schema: pa.Schema, batches: Batches) -> Batches:
    results_by_path = {}
    for result in (row for batch in batches for row in batch.to_pylist()):
        if result["error"] or result["path"] not in results_by_path:
            results_by_path[result["path"]] = result
        elif not results_by_path[result["path"]]["error"]:
            results_by_path[result["path"]]["total_rows"] += result["total_rows"]
    yield pa.RecordBatch.from_pylist(list(results_by_path.values()), schema)


def _read_splits(schema: pa.Schema, batches: Batches) -> Batches:
    for split in (row for batch in batches for row in batch.to_pylist()):
        if error := split.pop("error", None):
            yield pa.RecordBatch.from_pylist(
                [{REJECTED: (split["file_url"], error)}], schema
            )
        else:
            yield from read_split(FileSplit(**split), schema)


# Streaming readers


def stream_files(spark: SparkSession, pattern: str, **options: str | int) -> DataFrame:
    """Stream the ``path``, ``length`` and, if selected, ``content`` of each new file.

    Files must arrive by atomic rename. ``maxFileAge`` is raised because Spark otherwise ignores files more than a week
    older than the newest one.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).format("binaryFile")
    return reader.load(
        pattern, recursiveFileLookup=True, maxFileAge="36500d", **options
    )


def stream_measurements(
    spark: SparkSession,
    pattern: str,
    columns: Collection[str] | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream measurements from the directory matching ``pattern``, optionally selecting a subset of table columns.

    Raw files and table files may be mixed. Each is fully decoded first, and a corrupt file produces a :data:`REJECTED`
    row, which the streaming jobs quarantine. Spark skips zero-byte files. Files in a chunk store are already validated
    and are picked up once their manifest is written.
    """
    if _is_store(spark, pattern):
        manifests_df = stream_files(
            spark,
            f"{pattern}/*/manifest.json",
            maxFilesPerTrigger=MAX_MANIFESTS_PER_BATCH,
        )
        manifest = from_json(
            col("content").cast("string"), schemas.MANIFEST, {"mode": "FAILFAST"}
        )
        # Resolve chunks relative to their manifest so that the store can be moved.
        files_df = manifests_df.select(
            regexp_replace("path", "/[^/]*$", "").alias("path"), inline(array(manifest))
        )
        return read_stored_files(
            files_df.withColumn("file_url", coalesce("source_url", "original_file")),
            columns,
        )
    files_df = stream_files(
        spark, pattern, pathGlobFilter="*.parquet", maxBytesPerTrigger=batch_bytes
    )
    return read_validated_files(
        validate_files(files_df.withColumn("file_url", col("path"))), columns
    )


def replay_measurements(
    spark: SparkSession, path: str, columns: Collection[str]
) -> DataFrame:
    """Replay existing measurements at ``path`` as a stream, in any of the three layouts. Tables are read natively."""
    # File streams accept only directories and globs. Wrapping the name in braces makes a glob that can match one file.
    parent_dir, name = posixpath.split(glob_escaped(path.rstrip("/")))
    pattern = posixpath.join(parent_dir, f"{{{name}}}")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if _is_store(spark, pattern) or not _get_table_columns(
        spark, path, file_system.isFile(hadoop_path)
    ):
        return stream_measurements(spark, pattern, columns)
    reader = spark.readStream.schema(build_measurement_schema(columns))
    return reader.load(pattern, "parquet", maxBytesPerTrigger=MAX_BYTES_PER_BATCH)
