"""Salting for skewed tables, where one hot key (a shared address or a large file) may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from zonesift.operators.sizes import Size, get_fixed_row_width, measure_size

BROADCAST_ROWS = "spark.zonesift.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES = "spark.zonesift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
# Upper bound on the size of a row with a few numeric columns.
NARROW_ROW_BYTES = 128
# Use more salts than tasks so that a hot key spreads evenly despite hash collisions.
SALTS_PER_TASK = 4
# When key counts are available: the target rows per salt, and the maximum number of hot keys to broadcast.
ROWS_PER_SALT = 10_000
SALTED_KEYS = 10_000


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for expensive stages: the greater of the core count and the shuffle partition count.

    Spark's default of 200 partitions applies only on a cluster, where some executors may not have started yet.
    """
    sc = spark.sparkContext
    default_partitions = "1" if sc.master.startswith("local") else "200"
    return max(
        sc.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", default_partitions)),
    )


def fits_broadcast(spark: SparkSession, size: Size | int) -> bool:
    """Return whether ``size`` is within the broadcast limits. A row count is sufficient for narrow numeric rows."""
    size = size if isinstance(size, Size) else Size(size, size * NARROW_ROW_BYTES)
    max_rows = int(spark.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS)))
    return size.rows <= max_rows and size.bytes <= int(
        spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
    )


def with_join_hint(table: DataFrame, size: Size) -> DataFrame:
    """Hint a broadcast join if the upper bound ``size`` is within the broadcast limits, or else a sort-merge join."""
    return table.hint(
        "broadcast" if fits_broadcast(table.sparkSession, size) else "merge"
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Column | str,
    table_size: Size | None = None,
    table_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the possibly skewed ``rows`` with ``table`` without sending all rows of a hot key to one task.

    ``table_size`` is a measured upper bound on the size of ``table``, which is broadcast if small enough. The row
    count bound ``table_rows`` is sufficient only for fixed-width schemas; a table with variable-length columns is
    measured here if it is within the row limit.

    Otherwise, rows are salted with a hash of ``salt_by``, which is deterministic across task retries. Standard salting
    would replicate all of ``table`` once per salt. Here each row is replicated only for the salts that occur with its
    key, so hot keys spread across many tasks while rare keys need no replication.

    Finding those salts takes a second scan of ``rows`` and a second join. To avoid both, pass ``key_counts`` with one
    row per key and its ``count`` in ``rows``. Only the hottest keys are then salted; any other key has few rows or
    under 0.01% of the total. The counts only affect performance, so wrong or missing ones do not change the result.
    """
    spark = rows.sparkSession
    if table_rows is not None and fits_broadcast(spark, Size(table_rows, 0)):
        row_width = get_fixed_row_width(table.schema)
        table_size = (
            Size(table_rows, table_rows * row_width)
            if row_width
            else measure_size(table)
        )
    if table_size is not None and fits_broadcast(spark, table_size):
        return rows.join(broadcast(table), list(on), how)

    max_salts = SALTS_PER_TASK * get_task_count(spark)
    if key_counts is None:
        salted = rows.withColumn("salt", pmod(xxhash64(salt_by), max_salts))
        salts_in_use = salted.select(*on, "salt").distinct()
        replicated = salts_in_use.join(table.hint("merge"), list(on))
    else:
        # Ordering by all columns breaks ties and prevents column pruning, so Spark can reuse the key_counts shuffle.
        hot_keys = broadcast(
            key_counts.where(col("count") > ROWS_PER_SALT)
            .orderBy(desc("count"), *key_counts.columns)
            .limit(SALTED_KEYS)
            .select(
                *on,
                least(ceil(col("count") / ROWS_PER_SALT), lit(max_salts)).alias(
                    "salts"
                ),
            )
        )
        salt_count = coalesce("salts", lit(1))
        # Null keys never match, so their rows can be spread across all salts.
        row_salt_count = coalesce(
            *(when(col(key).isNull(), max_salts) for key in on), salt_count
        )
        salt = pmod(xxhash64(salt_by), row_salt_count)
        all_salts = explode(sequence(lit(0), salt_count - 1))
        salted = (
            rows.join(hot_keys, list(on), "left").withColumn("salt", salt).drop("salts")
        )
        replicated = (
            table.join(hot_keys, list(on), "left")
            .withColumn("salt", all_salts)
            .drop("salts")
        )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def with_group_size(rows: DataFrame, key: str, name: str, *, salt_by: str) -> DataFrame:
    """Add a column ``name`` with the number of rows sharing each row's ``key``, or null if the key is null.

    A window over ``key`` would send each group to one task. Instead, rows are counted per key and salt, the partial
    counts are summed in a window, and the totals are joined back.
    """
    salt_count = SALTS_PER_TASK * get_task_count(rows.sparkSession)
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), salt_count))
    partial_counts = salted.groupBy(key, "salt").count()
    group_sizes = partial_counts.select(
        key, "salt", F.sum("count").over(Window.partitionBy(key)).alias(name)
    )
    return salted.join(group_sizes.hint("merge"), [key, "salt"], "left").select(
        *rows.columns, name
    )
