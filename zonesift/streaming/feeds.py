"""Streaming jobs that incrementally update tables from measurements, lookups and probes.

Each ``start_`` function takes input streams, a folder for its checkpoint and tables, and a trigger. By default it
processes the available data and stops; with a trigger such as ``{"processingTime": "5 minutes"}`` it runs until
stopped. Jobs can be stopped and restarted at any point, and late data is never dropped. In a stream of raw files from
``stream_measurements``, a file that cannot be decoded does not block the job: it is recorded in the dead-letter table
``rejected``, and the rest of the batch is processed.

The named queries run one job until it has caught up. A file stream accepts only directories and glob patterns, so they
wrap each log's name in braces to form a glob that matches either a single file or a directory.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    format_string,
    get,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    timestamp_millis,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from zonesift.functions.expressions import (
    MICROS_PER_DAY,
    MILLIS_PER_HOUR,
    canonical,
    full_days_between,
)
from zonesift.operators.chunking import (
    DEFAULT_CHUNK_SIZE,
    WORD_BITS,
    RecordsWithFileStats,
    row_bitmask,
)
from zonesift.operators.names import NAME_COLUMNS, extract_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import with_join_hint, skew_join
from zonesift.plans.detection import PAIR_SCHEMA, RuleTables, find_high_risk_pairs
from zonesift.plans.reports import NEW_DOMAIN_DAYS
from zonesift.sources import schemas
from zonesift.sources.files import (
    BatchLog,
    ensure_checkpoint_dir,
    overriding,
    make_scratch_path,
)
from zonesift.sources.measurements import (
    MAX_BYTES_PER_BATCH,
    REJECTED,
    REJECTED_SCHEMA,
    replay_measurements,
)
from zonesift.sources.schemas import RCODE_NOERROR, RCODE_NXDOMAIN

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Streams append small batches to large tables, so a table is compacted only once it has this many parts.
MAX_PARTS = 16
# Name streams hold one state key per name, so state is kept on disk. A query copies its settings when it starts.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MANIFEST_SCHEMA = "file_url string, total_rows bigint, batches array<string>"
HOURLY_ACTIVITY_SCHEMA = "hour_start timestamp, query_type string, record_count bigint, no_such_name bigint, failed bigint"
REGISTRATION_SCHEMA = "domain string, lookup_id bigint, observed_at timestamp, registrar string, created_at timestamp"
MATCH_SCHEMA = (
    "lookup_id bigint, probe_id bigint, domain string, age_days int, protocol string"
)


def upsert_batch(
    df: DataFrame,
    batch: str,
    batch_log: BatchLog,
    merge_fn: Callable[[DataFrame], DataFrame],
    max_parts: int = MAX_PARTS,
) -> None:
    """Upsert a batch into a table with one row per key, skipping the batch if it is already committed.

    ``merge_fn`` must reduce rows to one per key, regardless of their order. Each batch is written as a separate part
    until there are ``max_parts``, and the next batch compacts them all. Readers must therefore also apply
    ``merge_fn`` to the stored parts (merge-on-read).
    """
    if batch in batch_log.batches():
        return
    part_paths = batch_log.folders()
    should_compact = len(part_paths) >= max_parts
    if should_compact:
        df = df.unionByName(df.sparkSession.read.schema(df.schema).parquet(*part_paths))
    with batch_log.commit(batch, replaces_table=should_compact) as path:
        merge_fn(df).write.parquet(path)


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger: Mapping,
) -> StreamingQuery:
    """Start a query that writes corrupt files to ``rejected``, then passes each batch and its ID to ``process_batch``.

    A batch completes only when both steps are committed, and a replayed batch skips committed steps. Each corrupt file
    is therefore recorded exactly once, and never after the valid rows of its batch.
    """
    ensure_checkpoint_dir(stream_df.sparkSession)
    rejected_log = BatchLog(stream_df.sparkSession, f"{folder}/rejected")

    def process_with_dead_letters(batch_df: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        if REJECTED in batch_df.columns:
            rejected_metrics = Observation()
            batch_df = batch_df.observe(
                rejected_metrics, count(REJECTED).alias("files")
            ).checkpoint()
            if rejected_metrics.get["files"] and batch not in rejected_log.batches():
                with rejected_log.commit(batch) as path:
                    batch_df.where(col(REJECTED).isNotNull()).select(
                        f"{REJECTED}.*"
                    ).write.parquet(path)
            batch_df = batch_df.where(col(REJECTED).isNull()).drop(REJECTED)
        process_batch(batch_df, batch)

    writer = stream_df.writeStream.foreachBatch(process_with_dead_letters).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.trigger(**trigger).start()


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_url`` and ``error`` of each raw file rejected by the job in ``folder``."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(
        *BatchLog(spark, f"{folder}/rejected").folders()
    )


# Continuous ingest


def file_totals(counts: DataFrame) -> DataFrame:
    """Aggregate per-batch row counts into one manifest row per file."""
    batches = sort_array(flatten(collect_list("batches")))
    return counts.groupBy("file_url").agg(
        F.sum("total_rows").alias("total_rows"), batches.alias("batches")
    )


def start_ingest(
    records: DataFrame,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> StreamingQuery:
    """Write a stream to ``rows``, deduplicated on ``(file_url, row_no)``, and keep one row per file in ``manifest``.

    Tracking every row in streaming state would make the state as large as the table. Instead, the manifest records
    which batches contain each file's rows, and a batch is deduplicated against only those. New files have none.
    """
    schema = records.drop(REJECTED).schema
    row_log = BatchLog(records.sparkSession, f"{folder}/rows")
    manifest_log = BatchLog(records.sparkSession, f"{folder}/manifest")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        spark = batch_df.sparkSession
        # Pack each record into a struct so the join, shuffle and window copy it whole instead of column by column.
        with_stats = RecordsWithFileStats(
            batch_df.select("file_url", "row_no", struct("*").alias("record"))
        )
        previous_batches = (
            spark.read.schema(MANIFEST_SCHEMA)
            .parquet(*manifest_log.folders())
            .join(with_stats.files, "file_url", "left_semi")
            .select(explode("batches").alias("batch"))
            .agg(collect_set("batch"))
            .first()[0]
        )
        if not previous_batches:
            return with_stats.without_copies(with_stats.records).select("record.*")

        word_index = shiftright("row_no", WORD_BITS).alias("word")
        stored_rows = spark.read.schema(schema).parquet(
            *row_log.folders(previous_batches)
        )
        stored_bitmaps = stored_rows.groupBy("file_url", word_index).agg(
            bit_or(row_bitmask()).alias("stored_bits")
        )
        new_rows = (
            with_stats.records.select("*", word_index)
            .join(
                with_join_hint(*checkpointed(stored_bitmaps)),
                ["file_url", "word"],
                "left",
            )
            .where(zeroifnull("stored_bits").bitwiseAND(row_bitmask()) == 0)
            .drop("word", "stored_bits")
        )
        return with_stats.without_copies(new_rows).select("record.*")

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if batch not in row_log.batches():
            with row_log.commit(batch) as path:
                deduplicate_batch(batch_df).write.option(
                    "maxRecordsPerFile", chunk_size
                ).parquet(path)
        inserted = batch_df.sparkSession.read.schema(schema).parquet(
            *row_log.folders([batch])
        )
        counts = inserted.groupBy("file_url").agg(
            count("*").alias("total_rows"), lit([batch]).alias("batches")
        )
        upsert_batch(counts, batch, manifest_log, file_totals)

    return _start_query(records, write_batch, folder, trigger)


# New names and their alerts


def get_first_seen_names(records: DataFrame) -> DataFrame:
    """Return the first occurrence of each name in a stream of records. Rows for rejected files pass through.

    No watermark is set, because a name must never count as new again, however late it recurs.
    """

    # Streaming deduplication has no map-side step, so deduplicate before the shuffle to avoid skew from hot names.
    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["domain"].drop_null().unique()
            null_arrays = [
                pa.nulls(len(names), batch[column].type) for column in rejected_cols
            ]
            yield pa.record_batch([names, *null_arrays], batch.schema.names)
            yield batch.filter(batch["domain"].is_null())

    rejected_cols = [REJECTED] if REJECTED in records.columns else []
    extracted = records.select(
        explode(extract_names(records)).alias("domain"), *rejected_cols
    ).dropna(how="all")
    return extracted.mapInArrow(deduplicate_locally, extracted.schema).dropDuplicates()


def start_name_feed(
    records: DataFrame, folder: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each name in a stream of records to ``names`` exactly once."""
    name_log = BatchLog(records.sparkSession, f"{folder}/names")

    def append_batch(names: DataFrame, batch: str) -> None:
        if batch in name_log.batches():
            # A replayed batch must still run the deduplication to update the state store.
            names.write.format("noop").mode("append").save()
        else:
            with name_log.commit(batch) as path:
                names.write.parquet(path)

    with overriding(records.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
        return _start_query(
            get_first_seen_names(records), append_batch, folder, trigger
        )


def stream_found_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the name feed and return the first-seen names."""
    records = replay_measurements(
        spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS
    )
    folder = make_scratch_path(spark, "name-feed")
    start_name_feed(records, folder).awaitTermination()
    return spark.read.schema("domain string").parquet(
        *BatchLog(spark, f"{folder}/names").folders()
    )


def start_alert_feed(
    records: DataFrame,
    tables: RuleTables,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each high-risk pair to ``alerts`` exactly once, when its suspect first appears in a stream of records."""
    alert_log = BatchLog(records.sparkSession, f"{folder}/alerts")

    def score_batch(names: DataFrame, batch: str) -> None:
        # Checkpoint to run the deduplication exactly once. Replayed batches also need it to update the state store.
        names = names.checkpoint()
        if batch not in alert_log.batches():
            with alert_log.commit(batch) as path:
                find_high_risk_pairs(names, tables).write.parquet(path)

    with overriding(records.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
        return _start_query(get_first_seen_names(records), score_batch, folder, trigger)


def stream_lookalike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert feed and return the high-risk alerts raised for first-seen names."""
    records = replay_measurements(
        spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS
    )
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    folder = make_scratch_path(spark, "alert-feed")
    start_alert_feed(
        records, RuleTables(config_lists, char_pairs, suffix_rules), folder
    ).awaitTermination()
    return spark.read.schema(PAIR_SCHEMA).parquet(
        *BatchLog(spark, f"{folder}/alerts").folders()
    )


# Hourly activity


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per hour and query type."""
    sums = [
        F.sum(metric).alias(metric)
        for metric in ("record_count", "no_such_name", "failed")
    ]
    return counts.groupBy("hour_start", "query_type").agg(*sums)


def start_hourly_activity(
    records: DataFrame, folder: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain record, NXDOMAIN and failure counts in ``hours``, per event-time hour (UTC) and query type.

    The table serves as the state: each batch's counts are added once, so arbitrarily late rows still update their hour.
    """
    hour_log = BatchLog(records.sparkSession, f"{folder}/hours")
    millis = col("timestamp_ms")
    status = col("status_code")

    def upsert_counts(batch_df: DataFrame, batch: str) -> None:
        counts = batch_df.where(
            millis.isNotNull() & col("query_type").isNotNull()
        ).select(
            timestamp_millis(millis - pmod(millis, MILLIS_PER_HOUR)).alias(
                "hour_start"
            ),
            "query_type",
            lit(1).cast("long").alias("record_count"),
            status.eqNullSafe(RCODE_NXDOMAIN).cast("long").alias("no_such_name"),
            (status.isNull() | ~status.isin(RCODE_NOERROR, RCODE_NXDOMAIN))
            .cast("long")
            .alias("failed"),
        )
        upsert_batch(counts, batch, hour_log, hourly_totals)

    return _start_query(records, upsert_counts, folder, trigger)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, NXDOMAIN and failure counts per hour and query type."""
    columns = ["timestamp_ms", "query_type", "status_code"]
    records = replay_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    folder = make_scratch_path(spark, "hourly-activity")
    start_hourly_activity(records, folder).awaitTermination()
    return hourly_totals(
        spark.read.schema(HOURLY_ACTIVITY_SCHEMA).parquet(
            *BatchLog(spark, f"{folder}/hours").folders()
        )
    )


# Registrations


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest lookup for each domain, breaking ties by highest ``lookup_id``."""
    values = struct("lookup_id", "observed_at", "registrar", "created_at")
    latest = lookups.groupBy("domain").agg(
        max_by(values, struct("observed_at", "lookup_id")).alias("latest")
    )
    return latest.select("domain", "latest.*")


def start_registration_table(
    lookups: DataFrame, folder: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest successful lookup for each domain into ``names``."""
    name_log = BatchLog(lookups.sparkSession, f"{folder}/names")
    successful_lookups = (
        lookups.withColumns(
            {"domain": canonical("domain_name"), "created_at": get("creation_date", 0)}
        )
        .where(col("error_text").isNull() & col("domain").isNotNull())
        .select("domain", "lookup_id", "observed_at", "registrar", "created_at")
    )

    def upsert_lookups(batch_df: DataFrame, batch: str) -> None:
        upsert_batch(batch_df, batch, name_log, latest_lookups)

    return _start_query(successful_lookups, upsert_lookups, folder, trigger)


def stream_whois_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful WHOIS lookup for each domain."""
    lookups = spark.readStream.schema(schemas.WHOIS_LOOKUPS).load(
        f"{data_dir}/{{whois_lookups.parquet}}",
        "parquet",
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
    )
    folder = make_scratch_path(spark, "registrations")
    start_registration_table(lookups, folder).awaitTermination()
    return latest_lookups(
        spark.read.schema(REGISTRATION_SCHEMA).parquet(
            *BatchLog(spark, f"{folder}/names").folders()
        )
    )


def _join_lookups_to_probes(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join lookups in ``left_events`` to probes in ``right_events`` for the same domain, at most 24 hours apart."""
    candidate_days = explode(sequence(col("day") - 1, col("day") + 1))
    lookups = left_events.where(col("lookup_id").isNotNull()).select(
        "domain",
        "lookup_id",
        "age_days",
        col("observed_at").alias("looked_up_at"),
        candidate_days.alias("day"),
    )
    probes = right_events.where(col("probe_id").isNotNull()).drop(
        "lookup_id", "age_days"
    )
    return (
        skew_join(probes, lookups, ["domain", "day"], salt_by="probe_id")
        .where(
            F.abs(unix_micros("observed_at") - unix_micros("looked_up_at"))
            <= MICROS_PER_DAY
        )
        .select("lookup_id", "probe_id", "domain", "age_days", "protocol")
    )


def start_live_new_domains(
    lookups: DataFrame,
    probes: DataFrame,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Join lookups of newly registered domains to HTTP 200 probes within 24 hours, and append them to ``matches``.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state. Instead, qualifying
    events are stored in Parquet, and each batch is joined only to events within one day of its date range.
    """
    event_log = BatchLog(lookups.sparkSession, f"{folder}/events")
    match_log = BatchLog(lookups.sparkSession, f"{folder}/matches")

    new_domain_lookups = (
        lookups.withColumn(
            "age_days", full_days_between(get("creation_date", 0), "observed_at")
        )
        .where(col("error_text").isNull() & (col("age_days") < NEW_DOMAIN_DAYS))
        .withColumn("event", format_string("lookup %d", "lookup_id"))
        .select("event", "domain_name", "observed_at", "lookup_id", "age_days")
    )
    successful_probes = (
        probes.where(col("error_text").isNull() & (col("status_code") == 200))
        .withColumn("event", format_string("probe %d", "probe_id"))
        .select("event", "domain_name", "observed_at", "probe_id", "protocol")
    )
    epoch_day = floor(unix_micros("observed_at") / MICROS_PER_DAY)
    events = (
        new_domain_lookups.unionByName(successful_probes, allowMissingColumns=True)
        .withColumns({"domain": canonical("domain_name"), "day": epoch_day})
        .where(col("domain").isNotNull())
        .drop("domain_name")
    )

    def match_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        batch_df = batch_df.distinct().checkpoint()
        min_day, max_day = batch_df.agg(F.min("day"), F.max("day")).first()
        # Encode the date range in the batch name so out-of-range batches can be pruned without being read.
        batch = f"{batch_id}_{min_day}_{max_day}"
        if min_day is None or batch in match_log.batches():
            return

        def overlaps_join_window(other_batch: str) -> bool:
            _, other_min_day, other_max_day = map(int, other_batch.split("_"))
            return (
                other_batch != batch
                and other_min_day <= max_day + 1
                and other_max_day >= min_day - 1
            )

        event_paths = event_log.folders(
            set(filter(overlaps_join_window, event_log.batches()))
        )
        prior_events = (
            spark.read.schema(events.schema)
            .parquet(*event_paths)
            .where(col("day").between(min_day - 1, max_day + 1))
        )
        if batch not in event_log.batches():
            with event_log.commit(batch) as path:
                batch_df.join(
                    prior_events.hint("merge"), "event", "left_anti"
                ).write.parquet(path)
        new_events = spark.read.schema(events.schema).parquet(
            *event_log.folders([batch])
        )
        with match_log.commit(batch) as path:
            _join_lookups_to_probes(
                new_events, prior_events.unionByName(new_events)
            ).unionByName(
                _join_lookups_to_probes(prior_events, new_events)
            ).write.parquet(
                path
            )

    return _start_query(events, match_batch, folder, trigger)


def stream_new_domains_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookups of newly registered domains joined to their HTTP 200 probes within 24 hours."""
    lookups = spark.readStream.schema(schemas.WHOIS_LOOKUPS).load(
        f"{data_dir}/{{whois_lookups.parquet}}",
        "parquet",
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
    )
    probes = spark.readStream.schema(schemas.HTTP_PROBES).load(
        f"{data_dir}/{{http_probes.parquet}}",
        "parquet",
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
    )
    folder = make_scratch_path(spark, "live-new-domains")
    start_live_new_domains(lookups, probes, folder).awaitTermination()
    return spark.read.schema(MATCH_SCHEMA).parquet(
        *BatchLog(spark, f"{folder}/matches").folders()
    )
