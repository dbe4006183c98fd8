"""Validation, date partitioning and file auditing for stored measurements."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    least,
    lit,
    pmod,
    regexp_extract,
    rtrim,
    shiftright,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from zonesift.functions.expressions import IPV4_PATTERN
from zonesift.operators.chunking import (
    BLOCK_BITS,
    ROWS_PER_TASK,
    RecordsWithFileStats,
    compute_file_stats,
)
from zonesift.operators.names import NAME_COLUMNS
from zonesift.operators.skew import skew_join, get_task_count, with_group_size
from zonesift.plans.archive import build_catalogue
from zonesift.sources import schemas
from zonesift.sources.files import (
    ensure_checkpoint_dir,
    glob_escaped,
    glob_paths,
    make_scratch_path,
)
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import PARTITION_COLUMNS, SOURCE_DATE_PARTITION_PATTERN

REQUIRED_COLUMNS = (
    "file_url",
    "row_no",
    "query_name",
    "query_type",
    "timestamp_ms",
    "response_type",
    "ip4_address",
)
BATCH_SIZE = 1000
# Hash partitioning only balances the load if each task receives several parts.
PARTS_PER_TASK = 16


# Validation


def validate_and_quarantine(records: DataFrame, folder: str) -> DataFrame:
    """Deduplicate records and write valid ones to ``accepted`` and invalid ones to ``quarantined``.

    Returns the quarantined table, with a ``reasons`` column listing the failed checks.
    """
    if missing := [
        column for column in REQUIRED_COLUMNS if column not in records.columns
    ]:
        raise ValueError(
            f"The measurements lack columns that validation needs: {', '.join(missing)}"
        )

    name = col("query_name")
    address = col("ip4_address")
    rejection_rules = {
        "no_name": name.isNull() | (rtrim(name, lit(".")) == ""),
        "no_type": col("query_type").isNull(),
        "no_time": col("timestamp_ms").isNull(),
        "bad_address": (col("response_type") == "A")
        & (address.isNull() | ~address.rlike(IPV4_PATTERN)),
    }
    reasons = [when(condition, reason) for reason, condition in rejection_rules.items()]
    is_valid = coalesce(*reasons).isNull()

    with_stats = RecordsWithFileStats(records)
    valid_df = with_stats.without_copies(with_stats.records.where(is_valid))
    invalid_df = with_stats.without_copies(with_stats.records.where(~is_valid))
    invalid_df = invalid_df.withColumn("reasons", array_compact(array(*reasons)))
    valid_df.write.parquet(f"{folder}/accepted")
    invalid_df.write.parquet(f"{folder}/quarantined")
    return records.sparkSession.read.schema(invalid_df.schema).parquet(
        f"{folder}/quarantined"
    )


def validate_dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid DNS records separately and return the invalid ones with their rejection reasons."""
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")
    return validate_and_quarantine(
        records, make_scratch_path(spark, "validated")
    ).select("file_url", "row_no", "query_name", "reasons")


# Storage partitioned by source and date


def write_by_date(records: DataFrame, root: str) -> None:
    """Write deduplicated records to the ``source=/year=/month=/day=`` partitions parsed from ``file_url``.

    Each partition is split into parts according to its row count, so a large partition is written by many tasks
    while a small one gets a single file.
    """
    # Pack each record into a struct so that each plan step copies it whole rather than column by column.
    with_stats = RecordsWithFileStats(
        records.select("file_url", "row_no", struct("*").alias("record"))
    )
    rows_per_part = min(
        with_stats.row_count // (PARTS_PER_TASK * get_task_count(records.sparkSession))
        + 1,
        ROWS_PER_TASK,
    )
    partition_values = {
        column: regexp_extract("file_url", SOURCE_DATE_PARTITION_PATTERN, group)
        for group, column in enumerate(PARTITION_COLUMNS, start=1)
    }
    partition_row_count = F.sum("total_rows").over(
        Window.partitionBy(*PARTITION_COLUMNS)
    )
    files_df = (
        with_stats.files.withColumns(partition_values)
        .where(col("source") != "")
        .select(
            "file_url",
            *PARTITION_COLUMNS,
            ceil(partition_row_count / rows_per_part).alias("part_count"),
        )
    )

    part_id = pmod(F.hash("file_url") + shiftright("row_no", BLOCK_BITS), "part_count")
    joined_df = skew_join(
        with_stats.records,
        files_df,
        ["file_url"],
        salt_by="row_no",
        table_size=with_stats.files_size.wider(2),
    )
    deduplicated_df = with_stats.without_copies(
        joined_df.withColumn("part", part_id), [*PARTITION_COLUMNS, "part"]
    )
    deduplicated_df.select("record.*", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(root)


def read_by_date(
    spark: SparkSession,
    root: str,
    schema: StructType,
    day: date,
    sources: Collection[str] = (),
) -> DataFrame:
    """Read one date's partitions, optionally filtered by source, without listing other dates.

    Partition columns are declared as strings to preserve zero padding.
    """
    data_fields = [field for field in schema if field.name not in PARTITION_COLUMNS]
    partition_fields = [
        StructField(column, StringType()) for column in PARTITION_COLUMNS
    ]
    pattern = f"{glob_escaped(root)}/source=*/year={day.year:04}/month={day.month:02}/day={day.day:02}"
    paths = map(glob_escaped, glob_paths(spark, pattern))
    records = (
        spark.read.schema(StructType(data_fields + partition_fields))
        .option("basePath", root)
        .parquet(*paths)
    )
    return records.where(col("source").isin(*sources)) if sources else records


def partitioned_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records partitioned by source and date, then return record counts for two sources on one date."""
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")
    root = make_scratch_path(spark, "by-date")
    write_by_date(records, root)
    return (
        read_by_date(
            spark, root, records.schema, date(2025, 1, 2), sources=("test", "xa")
        )
        .groupBy(*PARTITION_COLUMNS, "query_type")
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_url").alias("file_count"),
        )
    )


# File statistics


def listing_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive listings with stored measurements to find pending downloads and files no longer listed.

    ``name_shared`` flags files whose names would collide in a flat directory.
    """
    ensure_checkpoint_dir(spark)
    pages_df = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", schemas.ROW_KEY
    )

    listed_df = (
        build_catalogue(pages_df)
        .select("file_url")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    state = (
        when(col("total_rows").isNull(), "pending")
        .when(col("is_listed"), "stored")
        .otherwise("unlisted")
    )
    files_df = (
        listed_df.join(compute_file_stats(records), "file_url", "full")
        .select(
            "file_url",
            state.alias("state"),
            zeroifnull("total_rows").alias("stored_rows"),
            zeroifnull("extra_copies").alias("extra_copies"),
            substring_index("file_url", "/", -1).alias("file_name"),
        )
        .checkpoint()
    )
    return (
        with_group_size(files_df, "file_name", "namesakes", salt_by="file_url")
        .withColumn("name_shared", col("namesakes") > 1)
        .drop("file_name", "namesakes")
    )


def batch_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct domains in each 1000-row batch of a file, along with the file's cumulative distinct count."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", [*schemas.ROW_KEY, *NAME_COLUMNS]
    )

    # Keep nulls so that a batch with no domains still produces an output row.
    names = array_distinct(
        array(rtrim("query_name", lit(".")), "cname_name", "mx_address", "ns_address")
    )
    batch_no = col("batch_no")
    batch_domains_df = (
        RecordsWithFileStats(records.select("file_url", "row_no", names.alias("names")))
        .with_chunk_no(BATCH_SIZE, "total_rows")
        .select(
            "file_url",
            "total_rows",
            col("chunk_no").alias("batch_no"),
            explode_outer("names").alias("domain"),
        )
        .distinct()
    )

    # In both windows, each partition holds at most one row per batch of a file.
    first_batch = F.min(batch_no).over(Window.partitionBy("file_url", "domain"))
    batch_counts_df = (
        batch_domains_df.withColumn(
            "is_new", (batch_no == first_batch) & col("domain").isNotNull()
        )
        .groupBy("file_url", "total_rows", "batch_no")
        .agg(
            count("domain").alias("batch_domains"),
            count_if("is_new").alias("new_domains"),
        )
    )
    return batch_counts_df.select(
        "file_url",
        "batch_no",
        least(lit(BATCH_SIZE), col("total_rows") - (batch_no - 1) * BATCH_SIZE).alias(
            "row_count"
        ),
        "batch_domains",
        F.sum("new_domains")
        .over(Window.partitionBy("file_url").orderBy(batch_no))
        .alias("domains_so_far"),
    )
