"""Change tracking and persistent tables maintained by incremental daily runs.

Each run processes only the unprocessed files of one partition date. Runs can be restarted at any point and are
idempotent: rerunning a date is a no-op unless new files have arrived for it. Tables are bucketed by their keys,
so a run shuffles only the incoming date, never the stored data.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    instr,
    lag,
    lead,
    lit,
    max_by,
    month,
    sequence,
    shiftright,
    sort_array,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from zonesift.functions.expressions import (
    canonical,
    folder_date,
    utc_date,
    full_days_between,
)
from zonesift.operators.chunking import WORD_BITS, row_bitmask
from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import skew_join
from zonesift.plans.detection import PAIR_SCHEMA, RuleTables, find_high_risk_pairs
from zonesift.plans.reports import NEW_DOMAIN_DAYS
from zonesift.sources import schemas
from zonesift.sources.bucketed import MAX_PARTS, BucketedLog
from zonesift.sources.files import BatchLog, ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import RCODE_NOERROR, RCODE_NXDOMAIN, ROW_KEY

DATE_LEVELS = ("year", "month", "day")
SEEN_SCHEMA = "domain string, first_date date, batch string"
ALERT_SCHEMA = f"{PAIR_SCHEMA}, alert_date date"
INVENTORY_SCHEMA = "domain string, first_seen timestamp, last_seen timestamp, record_count bigint, days array<date>"
HISTORY_SCHEMA = (
    "owner_name string, response_type string, record_value string, "
    "first_seen timestamp, last_seen timestamp, sightings bigint"
)
FEED_SCHEMA = (
    "feed_date date, domain string, lookup_id bigint, registrar string, age_days int"
)
RECORD_KEY = ("owner_name", "response_type", "record_value")
# Measurement columns required by each of the three persistent tables.
ALERT_COLUMNS = (*ROW_KEY, *NAME_COLUMNS)
INVENTORY_COLUMNS = (*ROW_KEY, "query_name", "timestamp_ms")
_RECORD_VALUES = (
    "ip4_address",
    "ip6_address",
    "cname_name",
    "mx_address",
    "ns_address",
)
HISTORY_COLUMNS = (
    *ROW_KEY,
    "response_name",
    "response_type",
    "timestamp_ms",
    *_RECORD_VALUES,
)


# Day-over-day changes


def daily_domain_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days each domain was ``new``, ``dropped`` or ``returned``, ignoring days with only failed queries."""
    records = read_measurements(
        spark,
        f"{data_dir}/dns_records.parquet",
        ["query_name", "status_code", "timestamp_ms"],
    )
    return detect_presence_changes(records)


def detect_presence_changes(records: DataFrame) -> DataFrame:
    """Return a ``change`` for each ``day`` a domain started or stopped resolving, with the previous observed day."""
    daily_status = (
        records.where(
            col("timestamp_ms").isNotNull()
            & col("status_code").isin(RCODE_NOERROR, RCODE_NXDOMAIN)
        )
        .groupBy(
            canonical("query_name").alias("domain"),
            utc_date(col("timestamp_ms")).alias("day"),
        )
        .agg(bool_or(col("status_code") == RCODE_NOERROR).alias("is_live"))
        .where(col("domain").isNotNull())
    )
    # With one row per domain and day, window partition size is bounded by the number of days.
    domain_window = Window.partitionBy("domain").orderBy("day")
    is_live = col("is_live")
    was_live = lag("is_live").over(domain_window)
    change = (
        when(is_live & (count_if(is_live).over(domain_window) == 1), "new")
        .when(is_live & ~was_live, "returned")
        .when(was_live & ~is_live, "dropped")
    )
    changes = daily_status.select(
        "domain",
        "day",
        change.alias("change"),
        lag("day").over(domain_window).alias("previous_day"),
    )
    return changes.where(col("change").isNotNull())


def name_server_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each domain's name servers to reveal migrations and takeovers."""
    columns = ["query_name", "query_type", "ns_address", "timestamp_ms"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)

    daily_servers = (
        records.where((col("query_type") == "NS") & col("ns_address").isNotNull())
        .select(
            canonical("query_name").alias("domain"),
            utc_date(col("timestamp_ms")).alias("day"),
            canonical("ns_address").alias("server"),
        )
        .dropna()
        .groupBy("domain", "day")
        .agg(sort_array(collect_set("server")).alias("name_servers"))
    )
    domain_window = Window.partitionBy("domain")
    previous_servers = lag("name_servers").over(domain_window.orderBy("day"))
    versions = (
        daily_servers.withColumn(
            "has_changed", ~col("name_servers").eqNullSafe(previous_servers)
        )
        .withColumn(
            "version_no",
            count_if("has_changed").over(domain_window.orderBy("day")).cast("int"),
        )
        .groupBy("domain", "version_no", "name_servers")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_observed"))
    )
    valid_to = lead("valid_from").over(domain_window.orderBy("version_no"))
    return versions.select(
        "domain",
        "version_no",
        "name_servers",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_observed",
    )


# Date partitioning and incremental batches


def ensure_date_partitioned(
    records: DataFrame, *columns: str
) -> tuple[DataFrame, list[date]]:
    """Return date-partitioned records containing at least ``columns``, and their dates in ascending order.

    A table without ``year=/month=/day=`` partitions is staged in that layout once to avoid a full scan per date.
    """
    spark = records.sparkSession
    if not set(DATE_LEVELS) <= set(records.columns):
        day = col("folder_date")
        dated_records = (
            records.select(*dict.fromkeys([*ROW_KEY, *columns]))
            .withColumn("folder_date", explode(array(folder_date(col("file_url")))))
            .where(day.isNotNull())
            .withColumns({"year": year(day), "month": month(day), "day": F.day(day)})
            .drop("folder_date")
        )
        path = make_scratch_path(spark, "by-date")
        dated_records.write.partitionBy(*DATE_LEVELS).parquet(path)
        records = spark.read.schema(dated_records.schema).parquet(path)
    days = records.agg(
        collect_set(concat_ws("-", *DATE_LEVELS).try_cast("date"))
    ).first()[0]
    return records, sorted(days)


def filter_by_date(records: DataFrame, day: date) -> DataFrame:
    """Filter records to one partition date, using partition pruning if the table is partitioned by date."""
    if set(DATE_LEVELS) <= set(records.columns):
        for level in DATE_LEVELS:
            records = records.where(col(level).try_cast("int") == getattr(day, level))
        return records
    # Cheap substring checks avoid parsing the date for nearly all rows.
    url = col("file_url")
    partition_path = f"/year={day.year:04}/month={day.month:02}/day={day.day:02}/"
    matches_first_partition = instr(url, partition_path) == instr(url, "/year=")
    return records.where(
        url.contains(partition_path)
        & (matches_first_partition | (folder_date(url) == day))
    )


class _IncrementalBatch:
    """The ``records`` and ``file_count`` of one date's files that a persistent table has not yet processed.

    Each batch stores a manifest of its source files under ``_files``, so data and manifest are committed together.
    """

    def __init__(self, records: DataFrame, day: date, batch_log: BucketedLog):
        self._batch_log = batch_log
        self.batch = f"{day}_{len(batch_log.batches())}"

        day_records = filter_by_date(records, day)
        processed_files = filter_by_date(
            _read_processed_files(records.sparkSession, batch_log.folders()), day
        )
        self._files, size = checkpointed(
            day_records.select("file_url")
            .distinct()
            .join(processed_files, "file_url", "left_anti")
        )
        self.file_count = size.rows
        self.records = skew_join(
            day_records,
            self._files,
            ["file_url"],
            "left_semi",
            salt_by="row_no",
            table_size=size,
        )

    def commit(self, df: DataFrame) -> None:
        """Append bucket-aligned rows to the table and mark their source files as processed in the same commit."""
        with self._batch_log.commit(self.batch) as path:
            self._batch_log.write(df, path)
            self._files.write.parquet(f"{path}/_files")


def _read_processed_files(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    return spark.read.schema("file_url string").parquet(
        *(f"{part}/_files/*.parquet" for part in parts)
    )


def _compact(
    spark: SparkSession,
    batch_log: BucketedLog,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_parts: int = MAX_PARTS,
) -> None:
    """Compact similarly sized parts along with their file manifests."""
    batch_log.compact(
        combine,
        max_parts,
        lambda parts, path: _read_processed_files(spark, parts).write.parquet(
            f"{path}/_files"
        ),
    )


def _aggregate_sightings(
    records: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the first and last timestamps and the deduplicated row count for each key."""
    bitmap_word_stats = records.groupBy(
        *keys, "file_url", shiftright("row_no", WORD_BITS)
    ).agg(
        bit_count(bit_or(row_bitmask())).alias("distinct_rows"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )
    return bitmap_word_stats.groupBy(*keys).agg(
        timestamp_millis(F.min("first_ms")).alias("first_seen"),
        timestamp_millis(F.max("last_ms")).alias("last_seen"),
        F.sum("distinct_rows").alias(count_column),
    )


# Persistent tables


def raise_daily_alerts(
    records: DataFrame, days: Iterable[date], tables: RuleTables, folder: str
) -> DataFrame:
    """Append high-risk pairs for domains first seen on each of ``days`` and return the full alert table.

    New domains are committed first, in date order, and then every batch without alerts is scored. If a run stops
    between the two writes, the next run backfills the missing alerts regardless of which date it processes.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    seen_log = BucketedLog(spark, f"{folder}/seen", SEEN_SCHEMA)
    alert_log = BatchLog(spark, f"{folder}/alerts")

    for day in sorted(days):
        increment = _IncrementalBatch(records, day, seen_log)
        if not increment.file_count:
            continue
        new_domains = seen_log.unknown(explode_names(increment.records).distinct())
        increment.commit(
            new_domains.withColumns(
                {"first_date": lit(day), "batch": lit(increment.batch)}
            )
        )

    unscored_batches = sorted(set(seen_log.batches()) - set(alert_log.batches()))
    if unscored_batches:
        new_domains = spark.read.schema(SEEN_SCHEMA).parquet(
            *seen_log.folders(unscored_batches)
        )
        first_dates = new_domains.toDF("suspect", "alert_date", "batch")
        alerts = (
            find_high_risk_pairs(new_domains, tables)
            .join(first_dates.hint("merge"), "suspect")
            .checkpoint()
        )
        for batch in unscored_batches:
            with alert_log.commit(batch) as path:
                alerts.where(col("batch") == batch).drop("batch").write.parquet(path)
    _compact(spark, seen_log)
    return spark.read.schema(ALERT_SCHEMA).parquet(*alert_log.folders())


def daily_new_domain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert table after backfilling all partition dates and rerunning the latest (a no-op)."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", ALERT_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    tables = RuleTables(config_lists, char_pairs, suffix_rules)
    output_dir = make_scratch_path(spark, "daily-alerts")
    records, days = ensure_date_partitioned(records, *ALERT_COLUMNS)
    raise_daily_alerts(records, days, tables, output_dir)
    return raise_daily_alerts(records, days[-1:], tables, output_dir)


def combined_inventory(parts: DataFrame) -> DataFrame:
    """Aggregate stored inventory parts into one row per domain, deduplicating dates that span multiple parts."""
    return parts.groupBy("domain").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("record_count").alias("record_count"),
        sort_array(array_distinct(flatten(collect_list("days")))).alias("days"),
    )


def merge_into_inventory(
    records: DataFrame, day: date, table_path: str, max_parts: int = MAX_PARTS
) -> None:
    """Upsert the domains queried on one partition date into the stored inventory.

    Each date is written as a separate part. Parts are compacted once more than ``max_parts`` have a similar size.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    batch_log = BucketedLog(spark, table_path, INVENTORY_SCHEMA)
    increment = _IncrementalBatch(records, day, batch_log)
    if not increment.file_count:
        return

    queries = increment.records.withColumn("domain", canonical("query_name")).where(
        col("domain").isNotNull()
    )
    updates = _aggregate_sightings(queries, ["domain"], "record_count").withColumn(
        "days", array(lit(day))
    )
    increment.commit(batch_log.aligned(updates))
    _compact(spark, batch_log, combined_inventory, max_parts)


def domain_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain inventory after upserting every partition date and rerunning the earliest (a no-op)."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", INVENTORY_COLUMNS
    )
    table_path = make_scratch_path(spark, "inventory")
    records, days = ensure_date_partitioned(records, *INVENTORY_COLUMNS)
    for day in days + days[:1]:
        merge_into_inventory(records, day, table_path)
    inventory = combined_inventory(
        spark.read.schema(INVENTORY_SCHEMA).parquet(
            *BatchLog(spark, table_path).folders()
        )
    )
    days_seen = F.size("days").cast("long").alias("days_seen")
    return inventory.select(
        "domain", "first_seen", "last_seen", days_seen, "record_count"
    )


def combined_history(parts: DataFrame) -> DataFrame:
    """Aggregate stored history parts into one row per owner name, record type and value."""
    return parts.groupBy(*RECORD_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def merge_into_history(
    records: DataFrame, day: date, table_path: str, max_parts: int = MAX_PARTS
) -> None:
    """Merge the A, AAAA, CNAME, MX and NS records of one partition date into the stored history.

    Each date is written as a separate part. Parts are compacted once more than ``max_parts`` have a similar size.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    batch_log = BucketedLog(spark, table_path, HISTORY_SCHEMA, RECORD_KEY)
    increment = _IncrementalBatch(records, day, batch_log)
    if not increment.file_count:
        return

    record_type = col("response_type")
    record_value = (
        when(record_type == "A", col("ip4_address"))
        .when(record_type == "AAAA", col("ip6_address"))
        .when(record_type == "CNAME", canonical("cname_name"))
        .when(record_type == "MX", canonical("mx_address"))
        .when(record_type == "NS", canonical("ns_address"))
    )
    answers = increment.records.withColumns(
        {"owner_name": canonical("response_name"), "record_value": record_value}
    )
    answers = answers.where((col("record_value") != "") & col("owner_name").isNotNull())
    increment.commit(
        batch_log.aligned(_aggregate_sightings(answers, RECORD_KEY, "sightings"))
    )
    _compact(spark, batch_log, combined_history, max_parts)


def record_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DNS record history after merging every partition date."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", HISTORY_COLUMNS
    )
    table_path = make_scratch_path(spark, "record-history")
    records, days = ensure_date_partitioned(records, *HISTORY_COLUMNS)
    for day in days:
        merge_into_history(records, day, table_path)
    return combined_history(
        spark.read.schema(HISTORY_SCHEMA).parquet(
            *BatchLog(spark, table_path).folders()
        )
    )


# Newly registered domain feed


def publish_feeds(
    lookups: DataFrame, table_path: str, cutoff_times: Iterable[datetime] | None = None
) -> DataFrame:
    """Write a feed of newly registered domains as of each cutoff time (default: now) and return all stored feeds.

    Each feed uses the latest lookup per domain strictly before its cutoff and computes domain age at that cutoff.
    The feed date is the cutoff's UTC date, or the preceding date for a midnight cutoff. Existing feeds are never
    overwritten. ``is_first`` marks a domain's earliest feed. Lookups are read and shuffled once for all pending feeds.
    """
    spark = lookups.sparkSession
    ensure_checkpoint_dir(spark)
    batch_log = BatchLog(spark, table_path)
    cutoff_by_date = {
        (cutoff.astimezone(timezone.utc) - timedelta.resolution).date(): cutoff
        for cutoff in sorted(
            [datetime.now(timezone.utc)] if cutoff_times is None else cutoff_times
        )
    }
    pending = {
        day: cutoff
        for day, cutoff in cutoff_by_date.items()
        if day.isoformat() not in batch_log.batches()
    }

    if pending:
        cutoffs = lit(list(pending.values()))
        first_feed = F.size(
            F.filter(cutoffs, lambda cutoff: cutoff <= col("observed_at"))
        )
        created_at = when(col("error_text").isNull(), get("creation_date", 0)).alias(
            "created_at"
        )
        latest_lookup = max_by(
            struct("lookup_id", "registrar", created_at),
            struct("observed_at", "lookup_id"),
        )
        # With one row per domain and feed, window partition size is bounded by the number of days.
        next_feed = lead("first_feed", default=len(pending)).over(
            Window.partitionBy("domain").orderBy("first_feed")
        )
        feeds = (
            lookups.withColumns(
                {"domain": canonical("domain_name"), "first_feed": first_feed}
            )
            .where(
                col("domain").isNotNull() & (col("observed_at") < max(pending.values()))
            )
            .groupBy("domain", "first_feed")
            .agg(latest_lookup.alias("lookup"))
            .withColumn("next_feed", next_feed)
            .select(
                "domain",
                "lookup.*",
                explode(sequence("first_feed", col("next_feed") - 1)).alias("feed"),
            )
            .withColumn(
                "age_days", full_days_between("created_at", cutoffs[col("feed")])
            )
            .where(col("age_days") < NEW_DOMAIN_DAYS)
            .checkpoint()
        )
        for index, day in enumerate(pending):
            with batch_log.commit(day.isoformat()) as path:
                feeds.where(col("feed") == index).drop("feed").withColumn(
                    "feed_date", lit(day)
                ).write.parquet(path)

    stored_feeds = spark.read.schema(FEED_SCHEMA).parquet(*batch_log.folders())
    return stored_feeds.withColumn(
        "is_first",
        col("feed_date") == F.min("feed_date").over(Window.partitionBy("domain")),
    )


def newly_registered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of domains less than 30 days old for each date that has lookups."""
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    days = lookups.agg(collect_set(utc_date(unix_millis("observed_at")))).first()[0]
    cutoff_times = [
        datetime.combine(day + timedelta(days=1), time(), timezone.utc) for day in days
    ]
    return publish_feeds(
        lookups, make_scratch_path(spark, "registration-feed"), cutoff_times
    )
