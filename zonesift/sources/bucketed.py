"""Persistent tables bucketed by key, so joins and aggregations on that key do not shuffle them."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from zonesift.operators.skew import get_task_count
from zonesift.sources.files import (
    BatchLog,
    glob_escaped,
    resolve_hadoop_path,
    glob_paths,
    overriding,
)

# Bucket count for new tables; defaults to the task count. Existing tables keep their original bucket count.
NUM_BUCKETS_CONF = "spark.zonesift.buckets"
# Compact when more than this many of the newest parts are of similar size.
MAX_PARTS = 4


class BucketedLog(BatchLog):
    """A :class:`BatchLog` with all parts bucketed identically by ``keys``. One task reads a bucket across all parts.

    Spark only gets bucketing metadata from its catalog, so a temporary entry is registered while planning a read or
    performing a write. The table directory is self-contained and usable from any later session. Tables created without
    buckets, or whose path the catalog would interpret as a glob, remain unbucketed and are shuffled as usual.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        schema: str,
        keys: Sequence[str] = ("domain",),
    ):
        super().__init__(spark, resolve_hadoop_path(spark, table_path)[1].toString())
        self._schema, self._keys = schema, keys
        if markers := glob_paths(spark, f"{glob_escaped(self._table)}/buckets-*"):
            self.buckets = int(markers[0].rpartition("-")[2])
        elif self.batches() or glob_escaped(self._table) != self._table:
            self.buckets = None
        else:
            self.buckets = int(
                spark.conf.get(NUM_BUCKETS_CONF, str(get_task_count(spark)))
            )
            self._create_marker(f"{self._table}/buckets-{self.buckets}")

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or a subset of its :meth:`folders`."""
        folders = self.folders() if folders is None else folders
        if not folders or not self.buckets:
            return self._spark.read.schema(self._schema).parquet(*folders)
        pattern = f"{posixpath.dirname(folders[0])}/{{{','.join(map(posixpath.basename, folders))}}}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(self._keys)}) INTO {self.buckets} BUCKETS"
        )
        with self._catalog_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({self._schema}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so Spark does not shuffle the table instead."""
        return df.repartition(self.buckets, *self._keys) if self.buckets else df

    def ordered(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` to match the stored layout, so :meth:`write` can skip its sort."""
        if not self.buckets:
            return df
        return self.aligned(df).sortWithinPartitions(
            pmod(F.hash(*self._keys), self.buckets), *self._keys
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, partitioned by :meth:`aligned`."""
        # Avoid an anti-join: Spark would push it below the upstream aggregation, where hot keys still cause skew.
        stored_keys_df = self.read().select(*self._keys, lit(True).alias("is_stored"))
        joined_df = self.aligned(df).join(
            stored_keys_df.hint("merge"), list(self._keys), "left"
        )
        return joined_df.where(col("is_stored").isNull()).select(df.columns)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df``, already partitioned by :meth:`aligned`, to a commit's data directory."""
        if not self.buckets:
            df.write.parquet(path)
            return
        with self._catalog_name() as name:
            df.write.bucketBy(self.buckets, *self._keys).sortBy(
                *self._keys
            ).saveAsTable(name, "parquet", path=path)

    def compact(
        self,
        reduce_by_key: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_parts: int = MAX_PARTS,
        write_sidecars: Callable[[Sequence[str], str], None] = lambda parts, path: None,
    ) -> None:
        """Compact the newest parts into one, without a shuffle, if more than ``max_parts`` are of similar size.

        A part is included only if it is at most twice the combined size of all newer parts. Part sizes therefore grow
        geometrically, and each row is rewritten O(log n) times. ``reduce_by_key`` combines rows with the same key, and
        ``write_sidecars`` writes any auxiliary data from the parts to the new directory.
        """
        parts, total_bytes = [], 0
        for folder in reversed(self.folders()):
            file_system, part_path = resolve_hadoop_path(
                self._spark, f"{self._table}/data/{posixpath.basename(folder)}"
            )
            part_bytes = file_system.getContentSummary(part_path).getLength()
            if parts and part_bytes > 2 * total_bytes:
                break
            parts = [folder, *parts]
            total_bytes = total_bytes + part_bytes
        if len(parts) > max_parts:
            # Force a bucketed scan. Spark would skip it for a plain write, so every task would write to all buckets.
            bucketed_scan_conf = {
                "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
            }
            with self.merge(len(parts)) as path, overriding(
                self._spark, bucketed_scan_conf
            ):
                self.write(reduce_by_key(self.read(parts)), path)
                write_sidecars(parts, path)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        name = f"zonesift_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so dropping it leaves the data files in place.
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
