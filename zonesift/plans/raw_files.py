"""Jobs that ingest, unify, scan and profile the raw measurement files published by an archive.

Downloads are a table of ``file_url`` and ``content``, the bytes of a Parquet file. Schemas vary between files, and
some files are corrupt. A corrupt file is reported without affecting the others.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    format_string,
    inline,
    least,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from zonesift.functions.expressions import storage_name
from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import skew_join, get_task_count
from zonesift.plans.archive import Selection, build_catalogue
from zonesift.plans.detection import (
    HIGH_RISK_SCORE,
    SUSPICIOUS_SCORE,
    Roles,
    RuleTables,
    scored_pairs,
    with_name_flags,
)
from zonesift.plans.ingest import ChunkStore, Layout, ingest_contents
from zonesift.plans.reports import ANALYSIS_TIME
from zonesift.sources import schemas
from zonesift.sources.characters import default_char_pairs
from zonesift.sources.files import arrow_path, glob_paths, make_scratch_path
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import (
    RAW_COLUMN_NAMES,
    ROW_KEY,
    SOURCE_DATE_PARTITION_PATTERN,
)

TIME_UNITS = {"ms": "MILLIS", "us": "MICROS", "ns": "NANOS"}


# Ingestion


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as chunks with their source schema; return a row per stored chunk or per file with no chunks."""
    downloads = spark.read.schema(schemas.RAW_FILES).parquet(
        f"{data_dir}/raw_files.parquet"
    )
    store = ChunkStore(spark, make_scratch_path(spark, "chunks"))
    ingest_results = ingest_contents(downloads, store)

    string_list_type = pa.list_(pa.utf8())
    info_type = pa.struct(
        {
            "row_count": pa.int64(),
            "column_names": string_list_type,
            "unsigned_columns": string_list_type,
            "time_unit": pa.utf8(),
            "first_query_name": pa.utf8(),
        }
    )

    def describe(uri: str) -> tuple:
        file_system, path = arrow_path(uri)
        with parquet.ParquetFile(path, filesystem=file_system) as chunk:
            schema = chunk.schema_arrow
            unsigned_columns = [
                field.name
                for field in schema
                if pa.types.is_unsigned_integer(field.type)
            ]
            time_units = {
                field.name: field.type.unit
                for field in schema
                if pa.types.is_timestamp(field.type)
            }
            first_name = None
            if "query_name" in schema.names:
                first_name = next(chunk.iter_batches(1, columns=["query_name"]))[0][
                    0
                ].as_py()
            if not isinstance(first_name, str | None):
                first_name = (
                    first_name.decode(errors="replace")
                    if isinstance(first_name, bytes)
                    else str(first_name)
                )
            return (
                chunk.metadata.num_rows,
                schema.names,
                unsigned_columns,
                time_units.get("timestamp"),
                first_name,
            )

    @arrow_udf(
        "struct<row_count: bigint, column_names: array<string>, unsigned_columns: array<string>, "
        "time_unit: string, first_query_name: string>"
    )
    def describe_chunks(uris: pa.Array) -> pa.Array:
        return pa.array(
            [
                describe(uri) if uri else (0, None, None, None, None)
                for uri in uris.to_pylist()
            ],
            info_type,
        )

    chunk_path = format_string(
        "%s/%s/%d.parquet", lit(store.root), storage_name("file_url"), "chunk_no"
    )
    return (
        ingest_results.withColumn(
            "chunk_no", explode(sequence(least("chunk_count", lit(1)), "chunk_count"))
        )
        .repartition(get_task_count(spark), "file_url", "chunk_no")
        .withColumn("chunk", describe_chunks(when(col("chunk_no") > 0, chunk_path)))
        .select("file_url", "chunk_no", "status", "total_rows", "chunk.*")
    )


# Schema unification


def unify_store(store: ChunkStore, table_path: str) -> DataFrame:
    """Write all stored rows to a new measurement table and return incomplete files with their ``absent_columns``."""
    schema = StructType.fromDDL(schemas.DNS_RECORDS)
    read_measurements(store.spark, store.root).to(schema).write.parquet(table_path)

    column_mapping = create_map(
        *(lit(name) for pair in RAW_COLUMN_NAMES.items() for name in reversed(pair))
    )
    present_columns = transform(
        "columns", lambda name: coalesce(column_mapping[name], name)
    )
    absent_columns = array_except(
        lit([name for name in schema.names if name not in ROW_KEY]), present_columns
    )
    return (
        store.manifests()
        .where(col("format") == "parquet")
        .select("file_url", absent_columns.alias("absent_columns"))
        .where(F.size("absent_columns") > 0)
    )


def unify_raw_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads into a single table, write a report of failed and incomplete files, and return the table."""
    downloads = spark.read.schema(schemas.RAW_FILES).parquet(
        f"{data_dir}/raw_files.parquet"
    )
    output_dir = make_scratch_path(spark, "unified")
    store = ChunkStore(spark, f"{output_dir}/chunks")

    failed_files = (
        ingest_contents(downloads, store)
        .where(col("status") == "failed")
        .select("file_url", "error")
    )
    incomplete_files = unify_store(store, f"{output_dir}/dns_records.parquet")
    failed_files.unionByName(incomplete_files, allowMissingColumns=True).write.json(
        f"{output_dir}/problems"
    )
    return (
        spark.read.schema(schemas.DNS_RECORDS)
        .parquet(f"{output_dir}/dns_records.parquet")
        .select(
            *ROW_KEY,
            "query_type",
            "query_name",
            "response_ttl",
            "timestamp_ms",
            "worker_id",
            "status_code",
            "ip4_address",
            "asn",
            "cname_name",
            "mx_address",
            "mx_preference",
            "ns_address",
            "soa_serial",
        )
    )


# Per-file scanning


def scan_each_file(
    ingest_results: DataFrame,
    store: ChunkStore,
    tables: RuleTables,
    report_folder: str,
    now: datetime,
) -> DataFrame:
    """Score the watch-list against the names in each ingested file and return per-file metrics.

    Names repeat across files, so each is scored once and its pairs are joined back to the files that contain it.
    Reports are written to ``summaries/file=NAME`` and ``matches/file=NAME``; a summary lists the matched entries.
    An entry's own ``name_score`` is the same for every file, so it is written once, to ``watch_list``.
    """
    spark = store.spark
    file_col = storage_name("file_url").alias("file")
    files, files_size = checkpointed(
        ingest_results.select("file_url", "status", "total_rows", file_col)
    )
    ingested_files = files.where(col("status") == "ingested")
    occurrences = explode_names(
        store.measurements(ingested_files, ["file_url", *NAME_COLUMNS]), "file_url"
    )
    occurrences = (
        occurrences.withColumnRenamed("domain", "target").distinct().checkpoint()
    )

    watch_list = tables.config_lists.where(col("list_name") == "domains").select(
        col("entry").alias("domain")
    )
    flagged = with_name_flags(
        watch_list.dropna().distinct(), tables.config_lists, tables.suffix_rules
    )
    entries, entries_size = checkpointed(flagged)
    entries.write.json(f"{report_folder}/watch_list")
    has_suspicious_name = col("name_score") >= SUSPICIOUS_SCORE
    total_name_score, suspicious_name_count = entries.agg(
        zeroifnull(F.sum("name_score")), count_if(has_suspicious_name)
    ).first()

    target_counts = occurrences.groupBy("target").count().checkpoint()
    names = target_counts.select(col("target").alias("domain"))
    pairs, size = checkpointed(scored_pairs(names, tables, Roles.WATCH_AS_SUSPECT))
    pairs = pairs.withColumnRenamed("suspect", "domain")
    matches = skew_join(
        occurrences,
        pairs,
        ["target"],
        salt_by="file_url",
        table_size=size,
        key_counts=target_counts,
    )
    matches = matches.checkpoint()
    # Look up the storage name with a join, because recomputing it per match costs more than writing the match.
    joined = skew_join(
        matches,
        files.select("file_url", "file"),
        ["file_url"],
        salt_by="target",
        table_size=files_size,
    )
    matches_by_file = joined.select(*matches.columns, "file").hint("rebalance", "file")
    matches_by_file.write.partitionBy("file").json(f"{report_folder}/matches")

    entry_stats = matches.groupBy("file_url", "domain").agg(
        F.sum("similarity_score").alias("pair_points"),
        F.count("*").alias("matched_targets"),
    )
    score = col("name_score") + col("pair_points")
    entry_result = struct("domain", score.alias("score"), "matched_targets")
    match_stats = (
        skew_join(
            entry_stats,
            entries,
            ["domain"],
            salt_by="file_url",
            table_size=entries_size,
        )
        .groupBy("file_url")
        .agg(
            F.sum("pair_points").alias("pair_points"),
            F.sum("matched_targets").alias("matched_pairs"),
            count_if((score >= SUSPICIOUS_SCORE) & ~has_suspicious_name).alias(
                "made_suspicious"
            ),
            sort_array(collect_list(entry_result)).alias("matched_entries"),
        )
    )
    high_risk = (
        matches.where(col("similarity_score") >= HIGH_RISK_SCORE)
        .groupBy("file_url")
        .agg(sort_array(collect_set("target")).alias("high_risk_domains"))
    )
    name_counts = occurrences.groupBy("file_url").agg(
        F.count("*").alias("total_domains")
    )
    summaries = (
        ingested_files.join(name_counts.hint("merge"), "file_url", "left")
        .join(match_stats.hint("merge"), "file_url", "left")
        .join(high_risk.hint("merge"), "file_url", "left")
        .fillna(0)
        .select(
            "file_url",
            lit("scanned").alias("status"),
            "total_rows",
            "total_domains",
            (col("pair_points") + total_name_score).alias("total_score"),
            "matched_pairs",
            (col("made_suspicious") + suspicious_name_count).alias(
                "suspicious_entries"
            ),
            coalesce("high_risk_domains", array()).alias("high_risk_domains"),
            coalesce("matched_entries", array()).alias("matched_entries"),
        )
        .checkpoint()
    )
    dated_summaries = summaries.withColumn(
        "analysis_date", lit(f"{now:%Y-%m-%d %H:%M:%S}")
    )
    summaries_by_file = dated_summaries.select("*", file_col).repartition(
        get_task_count(spark), "file"
    )
    summaries_by_file.write.partitionBy("file").json(f"{report_folder}/summaries")

    unscanned_files = files.where(col("status") != "ingested").select(
        "file_url", "status"
    )
    return summaries.drop("matched_entries").unionByName(
        unscanned_files, allowMissingColumns=True
    )


def fetch_and_scan_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = Selection(),
    layout: Layout = Layout(),
    now: datetime = ANALYSIS_TIME,
) -> DataFrame:
    """Ingest and scan every download in the archive listing, returning each file's status and findings."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    downloads = spark.read.schema(schemas.RAW_FILES).parquet(
        f"{data_dir}/raw_files.parquet"
    )
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    pair_paths = glob_paths(spark, f"{data_dir}/char_pairs.parquet")
    char_pairs = (
        spark.read.schema(schemas.CHAR_PAIRS).parquet(*pair_paths)
        if pair_paths
        else default_char_pairs(spark)
    )

    folder = make_scratch_path(spark, "archive-scan")
    store = ChunkStore(spark, f"{folder}/chunks")
    results = ingest_contents(
        downloads, store, layout, wanted=build_catalogue(pages, selection)
    )
    return scan_each_file(
        results,
        store,
        RuleTables(config_lists, char_pairs, suffix_rules),
        f"{folder}/reports",
        now,
    )


# Profiling


def _count_leaf_columns(kind: pa.DataType) -> int:
    """Return the number of Parquet leaf columns used to store this Arrow type."""
    return (
        sum(
            _count_leaf_columns(kind.field(index).type)
            for index in range(kind.num_fields)
        )
        or 1
    )


def _profile_columns(content: bytes | None) -> list[tuple[str, str, int, int]] | None:
    """Return each column's name, stored type, row count and null count, or ``None`` if any data fails to decode."""
    try:
        parquet_file = parquet.ParquetFile(pa.BufferReader(content or b""))
        schema, null_counts = parquet_file.schema_arrow, [0] * len(
            parquet_file.schema_arrow
        )
        for batch in parquet_file.iter_batches(use_threads=False):
            batch.validate(full=True)
            null_counts = [
                count + column.null_count
                for count, column in zip(null_counts, batch.columns)
            ]
    except (OSError, ValueError, pa.ArrowException):
        return None

    profile, leaf_index = [], 0
    for field, null_count in zip(schema, null_counts):
        stored_type = parquet_file.schema.column(leaf_index).physical_type
        if pa.types.is_nested(field.type):
            stored_type = "NESTED"
        elif pa.types.is_timestamp(field.type) and stored_type == "INT64":
            stored_type = f"TIMESTAMP_{TIME_UNITS[field.type.unit]}"
        elif pa.types.is_unsigned_integer(field.type):
            stored_type = f"U{stored_type}"
        profile.append(
            (field.name, stored_type, parquet_file.metadata.num_rows, null_count)
        )
        leaf_index += _count_leaf_columns(field.type)
    return profile


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and types in each source's readable downloads, with their date ranges and null counts."""
    downloads = spark.read.schema(schemas.RAW_FILES).parquet(
        f"{data_dir}/raw_files.parquet"
    )
    fields = {
        "column_name": pa.utf8(),
        "stored_type": pa.utf8(),
        "row_count": pa.int64(),
        "null_count": pa.int64(),
    }

    @arrow_udf(
        "array<struct<column_name: string, stored_type: string, row_count: bigint, null_count: bigint>>"
    )
    def profile_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_profile_columns(content.as_py()) for content in batch],
                pa.list_(pa.struct(fields)),
            )

    source, *date_parts = (
        regexp_extract("file_url", SOURCE_DATE_PARTITION_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    day = concat_ws("-", *date_parts).try_cast("date")
    # Each readable file also emits a sentinel row with a null column_name, used to count the files per source.
    type_stats = (
        downloads.select(source.alias("source"), day.alias("day"), "content")
        .where(col("day").isNotNull())
        .select(
            "source", "day", inline(concat(profile_files("content"), array(lit(None))))
        )
        .groupBy("source", "column_name", "stored_type")
        .agg(
            F.count("*").alias("file_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )
    total_files = F.sum(when(col("column_name").isNull(), col("file_count"))).over(
        Window.partitionBy("source")
    )
    files_with_col = F.sum("file_count").over(
        Window.partitionBy("source", "column_name")
    )
    return type_stats.withColumn("files_without", total_files - files_with_col).where(
        col("column_name").isNotNull()
    )
