"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    regexp_extract,
    when,
    xxhash64,
)

from zonesift.functions.expressions import canonical
from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.sources.files import make_scratch_path
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import SOURCE_DATE_PARTITION_PATTERN

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HOST_COLUMNS = ("query_name", "ns_address", "mx_address", "ip4_address")
HEAVY_HITTER_MIN_SHARE = 0.0075
# This many counters keep the error in a host's count below 0.1% of the column total.
TRACKED_HOSTS = 4000


def approx_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per source and day, then merge them to estimate distinct domains at each level."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["file_url", *NAME_COLUMNS]
    )

    # Hash the domains because the sketch ignores empty strings. Group by URL first so that each is parsed only once.
    per_file = (
        explode_names(records, "file_url")
        .groupBy("file_url")
        .agg(hll_sketch_agg(xxhash64("domain"), SKETCH_PRECISION).alias("sketch"))
    )
    source, *date_parts = (
        regexp_extract("file_url", SOURCE_DATE_PARTITION_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    day = concat_ws("-", *date_parts).try_cast("date")
    daily = per_file.groupBy(source.alias("source"), day.alias("day")).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    path = make_scratch_path(spark, "sketches")
    daily.write.parquet(path)

    sketches = (
        spark.read.schema(daily.schema).parquet(path).where(col("day").isNotNull())
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    has_source = col("source").isNotNull()
    has_day = col("day").isNotNull()
    level = (
        when(has_source & has_day, "source_day")
        .when(has_source, "source")
        .when(has_day, "day")
        .otherwise("all")
    )
    # A cube over empty input has no grand total row, so compute that separately.
    subtotals = (
        sketches.cube("source", "day")
        .agg(estimate.alias("domain_estimate"))
        .where(has_source | has_day)
    )
    grand_total = sketches.agg(estimate.alias("domain_estimate"))
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        level.alias("level"), "*"
    )


def approx_rtt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 round-trip times per measurement worker to help identify slow workers."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["worker_id", "rtt"]
    )

    rtt, quantiles = col("rtt"), col("quantiles")
    return (
        records.where(col("worker_id").isNotNull() & (rtt >= 0) & (rtt < float("inf")))
        .groupBy("worker_id")
        .agg(
            count("*").alias("sample_count"),
            percentile_approx(rtt, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns({"p50": quantiles[0], "p95": quantiles[1], "p99": quantiles[2]})
        .drop("quantiles")
    )


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query names, name servers, mail hosts and IPs with at least about 0.75% of their column, in one pass."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", HOST_COLUMNS)

    # There are at most 1 / HEAVY_HITTER_MIN_SHARE heavy hitters, so setting k to twice that includes them all.
    top_k = call_function(
        "approx_top_k",
        col("host"),
        lit(int(2 / HEAVY_HITTER_MIN_SHARE)),
        lit(TRACKED_HOSTS),
    )
    return (
        records.unpivot([], list(HOST_COLUMNS), "column_name", "spelled")
        .withColumn("host", canonical("spelled"))
        .where(col("host").isNotNull())
        .groupBy("column_name")
        .agg(top_k.alias("leaders"), count("*").alias("column_total"))
        .select(
            "column_name",
            inline("leaders").alias("host", "row_estimate"),
            "column_total",
        )
        .where(col("row_estimate") >= HEAVY_HITTER_MIN_SHARE * col("column_total"))
    )
