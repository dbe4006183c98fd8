"""Current observations for each domain, stored in bucketed tables that reports can join without a shuffle.

The measurements and the three logs grow without bound, and a report built on them must first aggregate each to one row
per domain. This module does that work once, at ingestion. The tables keep the columns of the logs and are bucketed by
domain, so every report in :mod:`zonesift.plans.reports` can use them in place of the logs and return the same rows.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from zonesift.functions.expressions import canonical
from zonesift.operators.names import explode_names
from zonesift.plans.reports import (
    ANALYSIS_TIME,
    ANSWER_COLUMNS,
    BUCKETS_METADATA_KEY,
    GENERAL_PREFIXES,
    REPORT_COLUMNS,
    Evidence,
    build_domain_facts,
    extract_page_title,
)
from zonesift.sources import schemas
from zonesift.sources.bucketed import BucketedLog
from zonesift.sources.files import make_scratch_path
from zonesift.sources.measurements import read_measurements

# incremental_domain_report ingests observations before this time as the first batch, and the rest as the second.
FIRST_BATCH_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Partitioning step applied to deduplicated rows while they are still narrow, before their structs are flattened.
Partitioner = Callable[[DataFrame], DataFrame]


def incremental_domain_report(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Ingest the logs into the current observation tables in two batches, and build the domain report from them."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", [*ANSWER_COLUMNS, "timestamp_ms"]
    )
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    tls_probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )
    http_probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    store = CurrentObservations(spark, make_scratch_path(spark, "observations"))
    measured_early = col("timestamp_ms") < int(1000 * FIRST_BATCH_TIME.timestamp())
    observed_early = col("observed_at") < FIRST_BATCH_TIME
    for batch, is_early in (("early", True), ("late", False)):
        logs = (
            log.where(observed_early == is_early)
            for log in (lookups, tls_probes, http_probes)
        )
        in_batch = (
            measured_early
            if is_early
            else ~measured_early | col("timestamp_ms").isNull()
        )
        store.add(Evidence(records.where(in_batch), *logs), batch)

    names = explode_names(records, strip_dots=())
    return build_domain_facts(names, store.evidence(), suffix_rules, now).select(
        *REPORT_COLUMNS
    )


def _deduplicate_answers(
    answers: DataFrame, arrange: Partitioner = lambda rows: rows
) -> DataFrame:
    """Deduplicate DNS answers, packing the columns of each record type into a struct for hashing, shuffling and sorting.

    An answer populates the columns of only one record type, but each null takes as much space as a number. A struct
    whose fields are all null is stored as a single null, which keeps the rows narrow.
    """
    by_prefix = defaultdict(list)
    for column in answers.columns:
        by_prefix[column.partition("_")[0]].append(column)
    by_type = {
        prefix: group
        for prefix, group in by_prefix.items()
        if prefix not in GENERAL_PREFIXES and group[1:]
    }
    structs = {
        prefix: when(
            greatest(*(col(column).isNotNull() for column in group)), struct(*group)
        )
        for prefix, group in by_type.items()
    }
    field_paths = {
        column: f"{prefix}.{column}"
        for prefix, group in by_type.items()
        for column in group
    }
    packed = answers.withColumns(structs).drop(*field_paths)
    return arrange(packed.distinct()).select(
        *(field_paths.get(column, column) for column in answers.columns)
    )


def _get_latest_records(
    rows: DataFrame,
    arrange: Partitioner = lambda rows: rows,
    *,
    id_column: str,
    keys: Sequence[str] = ("domain",),
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct("observed_at", id_column)).alias("latest")
    )
    return arrange(latest).select(*keys, "latest.*").select(rows.columns)


def _strip_response_bodies(probes: DataFrame) -> DataFrame:
    """Strip each body to its title, as is done for oversized pages, and add the removed length to ``omitted_chars``."""
    body = col("body")
    stripped = when(
        body.isNotNull(),
        coalesce(concat(lit("<title>"), extract_page_title(body)), lit("")),
    )
    omitted_chars = (
        zeroifnull("omitted_chars")
        if "omitted_chars" in probes.columns
        else lit(0).cast("long")
    )
    return probes.withColumns(
        {
            "body": stripped,
            "omitted_chars": omitted_chars + length(body) - length(stripped),
        }
    )


# For each evidence table: its schema, and the function that deduplicates it to the rows that reports need.
_TABLES = Evidence(
    (
        schemas.build_measurement_schema(set(ANSWER_COLUMNS) - {"query_name"}),
        _deduplicate_answers,
    ),
    (schemas.WHOIS_LOOKUPS, partial(_get_latest_records, id_column="lookup_id")),
    (schemas.TLS_PROBES, partial(_get_latest_records, id_column="probe_id")),
    (
        schemas.HTTP_PROBES,
        partial(_get_latest_records, id_column="probe_id", keys=("domain", "protocol")),
    ),
)


class CurrentObservations:
    """Bucketed tables in ``folder`` with each domain's distinct DNS answers and latest WHOIS, TLS and HTTP results."""

    def __init__(self, spark: SparkSession, folder: str):
        self._logs = [
            BucketedLog(spark, f"{folder}/{table_name}", f"domain string, {schema}")
            for table_name, (schema, _) in _TABLES._asdict().items()
        ]

    def add(self, evidence: Evidence, batch: str) -> None:
        """Ingest new observations, unless ``batch`` is already committed. Only the new rows are shuffled.

        Late, out-of-order and duplicate rows are allowed. Ingestion is idempotent, so rerun it to recover from a failure.
        """
        incoming = evidence._replace(
            http_probes=_strip_response_bodies(evidence.http_probes)
        )
        for df, log, (schema, deduplicate) in zip(incoming, self._logs, _TABLES):
            if batch not in log.batches():
                domain = canonical(
                    "query_name" if df is incoming.dns_records else "domain_name"
                )
                keyed_df = df.withColumn("domain", domain).to(
                    StructType.fromDDL(f"domain string, {schema}")
                )
                with log.commit(batch) as path:
                    # Deduplicate before bucketing, so that a hot domain does not skew the task that writes its bucket.
                    log.write(
                        deduplicate(
                            keyed_df.where(col("domain").isNotNull()), log.ordered
                        ),
                        path,
                    )
            log.compact(deduplicate)

    def evidence(self) -> Evidence:
        """Return the tables as ``Evidence`` for reports, with the bucket count in the ``domain`` column's metadata."""
        return Evidence(
            *(
                log.read().withMetadata("domain", {BUCKETS_METADATA_KEY: log.buckets})
                for log in self._logs
            )
        )
