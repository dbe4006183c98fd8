"""Incremental daily scan of a chunk store.

Analysing a date reads only that date's data, and a date is reprocessed only when a new file arrives for it.

Results are stored in a persistent table. Each run atomically commits one folder for the dates it analysed::

    dates/                        file digest and totals for each date
    results/                      one row per date and watchlist entry
    summaries/scan_date=DATE/     JSON summary report for the date
    matches/scan_date=DATE/       all matches in the report, with their patterns and scores

The latest run for each date takes precedence, so a late-arriving file replaces only the results for its own date.
"""

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    xxhash64,
)

from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.operators.sizes import checkpointed, write_and_measure
from zonesift.operators.skew import skew_join
from zonesift.plans.detection import (
    HIGH_RISK_SCORE,
    SUSPICIOUS_SCORE,
    Roles,
    RuleTables,
    scored_pairs,
    with_name_flags,
)
from zonesift.plans.ingest import ChunkStore, Layout
from zonesift.plans.reports import ANALYSIS_TIME
from zonesift.sources import schemas
from zonesift.sources.files import BatchLog, ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_index, read_measurements

DATE_SCHEMA = (
    "scan_date date, last_run int, files_digest bigint, file_count bigint, total_rows bigint, total_domains bigint, "
    "report_folder string"
)
RESULT_SCHEMA = (
    "scan_date date, domain string, is_suspicious boolean, score bigint, matched_targets bigint, "
    "high_risk_targets bigint, total_domains bigint, file_count bigint, total_rows bigint, last_run int"
)
# daily_store_scan processes downloads fetched before this cutoff in its first run, and later ones in its second.
FIRST_RUN_TIME = datetime(2025, 1, 3, tzinfo=timezone.utc)


def daily_store_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: Layout = Layout(),
    now: datetime = ANALYSIS_TIME,
) -> DataFrame:
    """Ingest and scan the downloads in two runs, returning the result and run number per date and watchlist entry."""
    downloads = spark.read.schema(schemas.RAW_FILES).parquet(
        f"{data_dir}/raw_files.parquet"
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

    folder = make_scratch_path(spark, "daily-scan")
    store = ChunkStore(spark, f"{folder}/chunks")
    scans = DailyScans(store, f"{folder}/scans")
    is_first_batch = col("fetched_at") < FIRST_RUN_TIME
    for batch_filter in (is_first_batch, ~is_first_batch):
        store.add_raw(
            downloads.where(batch_filter).select("file_url", "content"), layout
        )
        scans.catch_up(RuleTables(config_lists, char_pairs, suffix_rules), now)
    return scans.results()


def _files_digest() -> Column:
    """Compute an order-independent digest of a group's file URLs, which must be distinct."""
    return bit_xor(xxhash64("file_url")).alias("files_digest")


class DailyScans:
    """Daily scans of ``store``, optionally restricted to ``sources``, with results persisted in ``folder``.

    A file's date comes from the partition path in its URL. Failed files and files without a date are ignored.
    """

    def __init__(
        self, store: ChunkStore, folder: str, sources: Collection[str] | None = None
    ):
        self._store, self._sources = store, sources
        self._runs = BatchLog(store.spark, folder)

    def dates(self) -> DataFrame:
        """Return each analysed date with its totals, its ``last_run`` and that run's ``report_folder``."""
        scan_history = self._stored("dates", DATE_SCHEMA)
        return (
            scan_history.groupBy("scan_date")
            .agg(max_by(struct("*"), "last_run").alias("last"))
            .select("last.*")
        )

    def results(self) -> DataFrame:
        """Return the latest result for each date and watchlist entry, with schema :data:`RESULT_SCHEMA`."""
        results = self._stored("results", RESULT_SCHEMA)
        keys = ["scan_date", "last_run"]
        # Safe to broadcast because there is only one row per date.
        return results.join(
            broadcast(self.dates().select(keys)), keys, "left_semi"
        ).select(results.columns)

    def catch_up(self, tables: RuleTables, now: datetime) -> list[date]:
        """Analyse and return the dates that are new or whose set of files has changed since their last scan.

        Candidates are found from the manifest index alone, so if a run stops after ingestion the next run recovers.
        """
        previous_digests = self.dates().select(
            col("scan_date").alias("file_date"), "files_digest"
        )

        def find_changed_dates(files: DataFrame) -> list[date]:
            stored_files = (
                files.where(col("format") == "parquet")
                .select("file_date", "file_url")
                .dropna()
                .distinct()
            )
            digests = stored_files.groupBy("file_date").agg(_files_digest())
            return sorted(
                row.file_date
                for row in digests.join(
                    previous_digests, digests.columns, "left_anti"
                ).collect()
            )

        index = read_index(self._store.spark, self._store.root)
        days = find_changed_dates(
            index
            if self._sources is None
            else index.where(col("source").isin(*self._sources))
        )
        # Recheck against the manifests: they are the source of truth, and the index may be ahead of them.
        days = days and find_changed_dates(self._store.manifests(days, self._sources))
        self.analyse(days, tables, now)
        return days

    def analyse(
        self, days: Collection[date], tables: RuleTables, now: datetime
    ) -> None:
        """Score the watchlist against all domains seen on each of ``days`` in one run, replacing only their results.

        Only the name columns of those dates' chunks are read. A domain seen on several dates is scored once.
        Dates with no stored files produce no results; dates whose files are empty still do.
        """
        spark = self._store.spark
        run_id = len(self._runs.batches()) + 1
        ensure_checkpoint_dir(spark)
        with self._runs.commit(str(run_id) if days else f"{run_id}-idle") as folder:
            if not days:
                return
            # Snapshot the files first, so a file ingested during this run is still detected as new by the next run.
            file_stats = (
                self._store.manifests(days, self._sources)
                .where(col("format") == "parquet")
                .groupBy(col("file_date").alias("scan_date"))
                .agg(
                    _files_digest(),
                    count("*").alias("file_count"),
                    F.sum("total_rows").alias("total_rows"),
                )
                .checkpoint()
            )
            records = read_measurements(
                spark,
                self._store.root,
                [*NAME_COLUMNS, "file_date"],
                dates=days,
                sources=self._sources,
            )
            daily_domains = (
                explode_names(records, "file_date")
                .toDF("scan_date", "target")
                .distinct()
                .checkpoint()
            )
            domain_counts = daily_domains.groupBy("scan_date").agg(
                count("*").alias("total_domains")
            )
            totals = file_stats.join(domain_counts, "scan_date", "left").fillna(0)
            run_metadata = {"last_run": lit(run_id), "report_folder": lit(folder)}
            totals, _ = write_and_measure(
                totals.withColumns(run_metadata), f"{folder}/dates"
            )
            results, _ = write_and_measure(
                _score_watchlist_entries(daily_domains, totals, days, tables, folder),
                f"{folder}/results",
            )
            _write_summaries(results, totals, now, f"{folder}/summaries")

    def _stored(self, name: str, schema: str) -> DataFrame:
        """Read table ``name`` across all committed runs, skipping idle runs because they have no folder."""
        reader = self._store.spark.read.schema(schema)
        run_folders = self._runs.folders(
            [batch for batch in self._runs.batches() if not batch.endswith("idle")]
        )
        return reader.parquet(*(f"{run_folder}/{name}" for run_folder in run_folders))


def _score_watchlist_entries(
    daily_domains: DataFrame,
    totals: DataFrame,
    days: Collection[date],
    tables: RuleTables,
    folder: str,
) -> DataFrame:
    """Write matches partitioned by date, and return aggregated scores per date and watchlist entry."""
    domains = daily_domains.select(col("target").alias("domain")).distinct()
    pairs, size = checkpointed(scored_pairs(domains, tables, Roles.WATCH_AS_SUSPECT))
    pairs = pairs.withColumnRenamed("suspect", "domain")
    matches = skew_join(
        daily_domains, pairs, ["target"], salt_by="scan_date", table_size=size
    ).checkpoint()
    matches.write.partitionBy("scan_date").json(f"{folder}/matches")

    match_stats = matches.groupBy("scan_date", "domain").agg(
        F.sum("similarity_score").alias("pair_points"),
        count("*").alias("matched_targets"),
        count_if(col("similarity_score") >= HIGH_RISK_SCORE).alias("high_risk_targets"),
    )
    watchlist = tables.config_lists.where(col("list_name") == "domains").select(
        col("entry").alias("domain")
    )
    score = col("name_score") + col("pair_points")
    return (
        with_name_flags(
            watchlist.dropna().distinct(), tables.config_lists, tables.suffix_rules
        )
        .withColumn("scan_date", explode(lit(sorted(set(days)))))
        .join(broadcast(totals.drop("files_digest", "report_folder")), "scan_date")
        .join(match_stats.hint("merge"), ["scan_date", "domain"], "left")
        .fillna(0)
        .withColumns({"score": score, "is_suspicious": score >= SUSPICIOUS_SCORE})
    )


def _write_summaries(
    results: DataFrame, totals: DataFrame, now: datetime, folder: str
) -> None:
    """Write each date's summary as JSON Lines, with one line of totals and one line per watchlist entry.

    This keeps line size independent of the size of the watchlist.
    """
    date_totals = totals.select(
        "scan_date", "total_domains", "file_count", "total_rows"
    )
    totals_lines = date_totals.withColumn(
        "analysis_date", lit(f"{now:%Y-%m-%d %H:%M:%S}")
    )
    metrics = (
        "is_suspicious",
        "score",
        "suspicious_length",
        "suspicious_tld",
        "matched_targets",
        "high_risk_targets",
    )
    lines = totals_lines.unionByName(
        results.select("scan_date", "domain", *metrics), allowMissingColumns=True
    )
    lines.hint("rebalance", "scan_date").write.partitionBy("scan_date").json(folder)
