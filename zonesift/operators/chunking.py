"""Row numbering and deduplication for measurement files.

A file consists of the rows with one ``file_url``, ordered by ``row_no``. Rows that match on both are duplicates and
count once. A single file may hold a large share of all rows, so no file is sorted or numbered whole in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    dense_rank,
    floor,
    lag,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from zonesift.operators.membership import KeyFilter
from zonesift.operators.sizes import Size, build_size_aggregates
from zonesift.operators.skew import skew_join, get_task_count
from zonesift.sources.files import ensure_checkpoint_dir

DEFAULT_CHUNK_SIZE = 8192
ROWS_PER_TASK = 1_000_000
# A bitmap word covers 2**6 consecutive row numbers, and a block covers 2**14 row numbers.
WORD_BITS = 6
BLOCK_BITS = 14
# If more rows than this map to one bitmap word, the file is deduplicated before the shuffle instead of after.
DUPLICATE_SKEW_THRESHOLD = 1024
# Maximum number of selected files to list in an IN filter, which lets Parquet skip the row groups of other files.
NAMED_FILES = 10_000


def row_bitmask() -> Column:
    """Return the bitmask of ``row_no`` in its word. OR-ing these deduplicates and compacts rows before any shuffle."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod("row_no", 2**WORD_BITS).cast("int")
    )


def compute_file_stats(records: DataFrame) -> DataFrame:
    """Compute per-file statistics in one pass that reads only ``file_url`` and ``row_no``."""
    word_stats = records.groupBy("file_url", shiftright("row_no", WORD_BITS)).agg(
        bit_count(bit_or(row_bitmask())).alias("distinct_rows"),
        count("*").alias("delivered_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )
    total_rows = F.sum("distinct_rows")
    return word_stats.groupBy("file_url").agg(
        total_rows.alias("total_rows"),
        (F.sum("delivered_rows") - total_rows).alias("extra_copies"),
        F.min("first_row_no").alias("first_row_no"),
        (F.max("last_row_no") - (total_rows - 1) > F.min("first_row_no")).alias(
            "has_gaps"
        ),
        (F.max("delivered_rows") > DUPLICATE_SKEW_THRESHOLD).alias("is_flooded"),
        bool_or(col("file_url").isNull() | col("first_row_no").isNull()).alias(
            "lacks_keys"
        ),
    )


class RecordsWithFileStats:
    """Records paired with the :func:`compute_file_stats` output for all their files, or for the selected ``files``.

    Raises ``ValueError`` if a row has no ``file_url`` or ``row_no``, since it cannot be deduplicated.
    """

    def __init__(self, records: DataFrame, files: DataFrame | None = None):
        ensure_checkpoint_dir(records.sparkSession)
        use_all_files = files is None
        files = compute_file_stats(records) if use_all_files else files
        observation = Observation()
        flags = (
            bool_or(flag).alias(flag)
            for flag in ("has_gaps", "is_flooded", "lacks_keys")
        )
        row_count = zeroifnull(F.sum("total_rows")).alias("row_count")
        self.files = files.observe(
            observation, *build_size_aggregates(files), row_count, *flags
        ).checkpoint()
        stats = observation.get
        self.files_size = Size(stats["rows"], stats["bytes"])
        self.file_count = stats["rows"]
        self.row_count = stats["row_count"]
        self.has_gaps = stats["has_gaps"]
        self.is_flooded = stats["is_flooded"]
        if stats["lacks_keys"]:
            raise ValueError(
                "Some measurements have no file_url or row_no; raw files need the measurement reader"
            )

        self.records = records = (
            records if use_all_files else self._of_interest(records)
        )
        if self.is_flooded:
            flags = self.files.select("file_url", "is_flooded")
            flagged = skew_join(
                records,
                flags,
                ["file_url"],
                salt_by="row_no",
                table_size=self.files_size,
            )
            deduplicated = flagged.where(col("is_flooded")).dropDuplicates(
                ["file_url", "row_no"]
            )
            self.records = (
                flagged.where(~col("is_flooded"))
                .unionByName(deduplicated)
                .select(records.columns)
            )

    def _of_interest(self, records: DataFrame) -> DataFrame:
        """Prefilter to the selected files, if possible before the wide rows are decoded. May keep false positives."""
        urls = self.files.select("file_url")
        if self.file_count > NAMED_FILES:
            return KeyFilter(urls, self.files_size).sieve(records, col("file_url"))
        return records.where(
            col("file_url").isin([row.file_url for row in urls.collect()])
        )

    def with_chunk_no(
        self, chunk_size: Column | int, *file_columns: Column | str
    ) -> DataFrame:
        """Return the records with ``chunk_no`` and the per-file ``file_columns`` added. Duplicates may remain.

        For files with contiguous row numbers, a row's position is its offset from the first row. Only files with gaps
        are shuffled, to rank each row within its block and add the row count of the preceding blocks.
        """
        file_stats = self.files.select(
            "file_url", "first_row_no", "has_gaps", *file_columns
        )
        joined = skew_join(
            self.records,
            file_stats,
            ["file_url"],
            salt_by="row_no",
            table_size=self.files_size,
        )
        indexed = joined.where(~col("has_gaps")).withColumn(
            "place", col("row_no") - col("first_row_no")
        )
        if self.has_gaps:
            with_gaps = joined.where(col("has_gaps")).withColumn(
                "block", shiftright("row_no", BLOCK_BITS)
            )
            block_sizes = with_gaps.groupBy("file_url", "block").agg(
                count_distinct("row_no").alias("size")
            )
            block_window = Window.partitionBy("file_url", "block").orderBy("row_no")
            indexed = indexed.unionByName(
                with_gaps.join(
                    _with_block_offsets(block_sizes).hint("merge"),
                    ["file_url", "block"],
                )
                .withColumn(
                    "place", col("rows_before") + dense_rank().over(block_window) - 1
                )
                .drop("block", "rows_before")
            )
        chunked = indexed.withColumn("chunk_no", floor(col("place") / chunk_size) + 1)
        return chunked.drop("first_row_no", "has_gaps", "place")

    def without_copies(
        self, df: DataFrame, keys: Sequence[str] = ("file_url", "block")
    ) -> DataFrame:
        """Repartition records by ``keys``, sort them in file order and deduplicate them.

        This takes one shuffle and one sort, whereas ``dropDuplicates`` would aggregate a hundred columns. It also keeps
        adjacent rows together, so they still compress well. A temporary ``block`` column is available as a key.
        """
        num_partitions = max(
            get_task_count(df.sparkSession), self.row_count // ROWS_PER_TASK
        )
        window_keys = list(dict.fromkeys([*keys, "file_url"]))
        return (
            df.withColumn("block", shiftright("row_no", BLOCK_BITS))
            .repartition(num_partitions, *keys)
            .withColumn(
                "previous_row_no",
                lag("row_no").over(Window.partitionBy(*window_keys).orderBy("row_no")),
            )
            .where(~col("row_no").eqNullSafe(col("previous_row_no")))
            .sortWithinPartitions(*window_keys, "row_no")
            .drop("block", "previous_row_no")
        )


def _with_block_offsets(blocks: DataFrame, levels: int = 3) -> DataFrame:
    """Compute ``rows_before`` for each ``block``: the total ``size`` of the preceding blocks in its file.

    Sparse row numbers can put every row in its own block, so the prefix sum is computed within groups of 2**17
    blocks and then recursively across groups. Three levels cover all block numbers.
    """
    group = shiftright("block", 17) if levels > 1 else lit(0)
    group_window = Window.partitionBy("file_url", "group").orderBy("block")
    offsets = blocks.withColumn("group", group).withColumn(
        "earlier", F.sum("size").over(group_window) - col("size")
    )
    if levels == 1:
        return offsets.select("file_url", "block", col("earlier").alias("rows_before"))
    group_sizes = blocks.groupBy("file_url", group.alias("block")).agg(
        F.sum("size").alias("size")
    )
    group_offsets = _with_block_offsets(group_sizes, levels - 1).withColumnRenamed(
        "block", "group"
    )
    offsets = offsets.join(group_offsets.hint("merge"), ["file_url", "group"])
    return offsets.select(
        "file_url", "block", (col("rows_before") + col("earlier")).alias("rows_before")
    )
