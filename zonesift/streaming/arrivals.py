"""Streaming pipeline from raw files to alerts that tolerates corrupt files.

Each micro-batch validates its files by decoding them in full. It then runs three stages, each committed once, so a
restart repeats only the interrupted stage::

    files/     rows of valid files, their manifest, and rejected files with their errors, in a single commit
    names/     names in those rows that are not yet in the feed
    alerts/    high-risk pairs for those names

Only files that cannot be decoded are rejected. Storage errors, on read or write, fail the batch.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from zonesift.functions.expressions import storage_name
from zonesift.operators.names import explode_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import skew_join
from zonesift.plans.detection import PAIR_SCHEMA, RuleTables, find_high_risk_pairs
from zonesift.sources import schemas
from zonesift.sources.bucketed import BucketedLog
from zonesift.sources.data_source import list_parquet_files
from zonesift.sources.files import (
    BatchLog,
    ensure_checkpoint_dir,
    glob_escaped,
    resolve_hadoop_path,
)
from zonesift.sources.measurements import (
    MAX_BYTES_PER_BATCH,
    REJECTED,
    REJECTED_SCHEMA,
    stream_files,
    validate_files,
    read_validated_files,
)
from zonesift.streaming.feeds import AVAILABLE_NOW_TRIGGER

MANIFEST_SCHEMA = (
    "file_url string, path string, total_rows bigint, columns array<string>"
)


class ArrivalStore:
    """Tables maintained by the stream under ``folder``. Only one stream may write to them at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._files = BatchLog(spark, f"{folder}/files")
        self._names = BucketedLog(spark, f"{folder}/names", "domain string")
        self._alerts = BatchLog(spark, f"{folder}/alerts")

    def start(
        self,
        landing_dir: str,
        tables: RuleTables,
        file_urls: DataFrame | None = None,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
        batch_bytes: int = MAX_BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start ingesting Parquet files of any schema from ``landing_dir``, recursively. Files must appear atomically.

        Download file names are derived from their URLs. If ``file_urls`` is given, each matching file is mapped back
        to its ``file_url``; other files fall back to their path. Each URL is stored once, and a rejected file can be
        redelivered after it is fixed.
        """
        ensure_checkpoint_dir(self._spark)
        landing_dir = resolve_hadoop_path(self._spark, landing_dir)[1].toString()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = str(batch_id)
            if batch not in self._files.batches():
                self._store_files(
                    _named(_with_empty_files(batch_df, landing_dir), file_urls), batch
                )
            if batch not in self._names.batches():
                unseen_names = self._names.unknown(
                    explode_names(self.rows([batch])).distinct()
                )
                with self._names.commit(batch) as path:
                    self._names.write(unseen_names, path)
            if batch not in self._alerts.batches():
                new_names = self._spark.read.schema("domain string").parquet(
                    *self._names.folders([batch])
                )
                with self._alerts.commit(batch) as path:
                    find_high_risk_pairs(new_names, tables).write.parquet(path)
            self._names.compact()

        options = {"pathGlobFilter": "*.parquet", "maxBytesPerTrigger": batch_bytes}
        files = stream_files(self._spark, glob_escaped(landing_dir), **options).select(
            "path", "length"
        )
        writer = files.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def rows(self, batches: list[str] | None = None) -> DataFrame:
        """Return the measurements from valid files, optionally limited to ``batches``."""
        return self._part("rows", schemas.DNS_RECORDS, batches)

    def manifest(self) -> DataFrame:
        """Return the landing path, row count and source columns of each stored file."""
        return self._part("manifest", MANIFEST_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return one row per rejected ``file_url``, with its ``error``."""
        return self._part("rejected", REJECTED_SCHEMA)

    def names(self) -> DataFrame:
        """Return the feed of distinct names found so far."""
        return self._names.read()

    def alerts(self) -> DataFrame:
        """Return one row per high-risk pair of a watched name and a name in the feed."""
        return self._spark.read.schema(PAIR_SCHEMA).parquet(*self._alerts.folders())

    def file_report(self) -> DataFrame:
        """Return each file's status (``stored`` or ``rejected``), row count and alert count, plus feed and alert
        totals. A file's alert count covers all of its names, including those first seen in another file.
        """
        alerts_per_name, size = checkpointed(
            self.alerts().groupBy(col("suspect").alias("domain")).count()
        )
        occurrences = explode_names(self.rows(), "file_url").distinct()
        alert_counts = (
            skew_join(
                occurrences,
                alerts_per_name,
                ["domain"],
                salt_by="file_url",
                table_size=size,
            )
            .groupBy("file_url")
            .agg(F.sum("count").alias("alert_count"))
        )
        row_counts = (
            self.rows().groupBy("file_url").agg(count("*").alias("stored_rows"))
        )
        is_stored = col("total_rows").isNotNull()
        return (
            self.manifest()
            .join(self.rejected().hint("merge"), "file_url", "full")
            .join(row_counts.hint("merge"), "file_url", "left")
            .join(alert_counts.hint("merge"), "file_url", "left")
            .select(
                "file_url",
                when(is_stored, "stored").otherwise("rejected").alias("status"),
                when(~is_stored, col("error")).alias("error"),
                *(
                    zeroifnull(metric).alias(metric)
                    for metric in ("stored_rows", "alert_count")
                ),
                lit(self.names().count()).cast("long").alias("feed_total"),
                lit(self.alerts().count()).cast("long").alias("alert_total"),
            )
        )

    def _part(
        self, table_name: str, schema: str, batches: list[str] | None = None
    ) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{path}/{table_name}" for path in self._files.folders(batches))
        )

    def _store_files(self, files: DataFrame, batch: str) -> None:
        is_valid = col("error").isNull()
        new_files = files.join(
            self.manifest().select("file_url").hint("merge"), "file_url", "left_anti"
        )
        best_copy = min_by(struct("*"), struct(~is_valid, "path")).alias("file")
        validated = (
            validate_files(new_files)
            .groupBy("file_url")
            .agg(best_copy)
            .select("file.*")
            .checkpoint()
        )
        rejected = validated.where(~is_valid).join(
            self.rejected().select("file_url"), "file_url", "left_anti"
        )
        with self._files.commit(batch) as path:
            read_validated_files(validated.where(is_valid)).drop(
                REJECTED
            ).write.parquet(f"{path}/rows")
            validated.where(is_valid).drop("pieces", "error").write.parquet(
                f"{path}/manifest"
            )
            rejected.select("file_url", "error").write.parquet(f"{path}/rejected")


def _with_empty_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Add zero-byte files so that they can be rejected.

    Such files trigger a batch, but Spark omits them from its rows, so a separate task lists them.
    """

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = [path for path, size in list_parquet_files(landing_dir) if not size]
        yield pa.record_batch(
            {"path": pa.array(paths, pa.utf8()), "length": pa.repeat(0, len(paths))}
        )

    return files.unionByName(
        files.sparkSession.range(1, numPartitions=1).mapInArrow(
            list_empty_files, files.schema
        )
    )


def _named(files: DataFrame, file_urls: DataFrame | None) -> DataFrame:
    if file_urls is None:
        return files.withColumn("file_url", col("path"))
    download_name = concat(storage_name("file_url"), lit(".parquet"))
    downloads = file_urls.select("file_url", download_name.alias("name")).distinct()
    joined = files.withColumn("name", substring_index("path", "/", -1)).join(
        downloads.hint("merge"), "name", "left"
    )
    return joined.select(
        "path", "length", coalesce("file_url", "path").alias("file_url")
    )
