"""Case tracking for suspicious domains: the lookup refresh queue and timelines of confirmed phishing cases."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_multiply,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from zonesift.functions.expressions import canonical, folder_date, utc_date
from zonesift.operators.membership import KeyFilter
from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import skew_join
from zonesift.plans.detection import Roles, RuleTables, find_high_risk_pairs
from zonesift.plans.history import detect_presence_changes
from zonesift.plans.reports import ANALYSIS_TIME, Evidence, get_latest_registrations
from zonesift.sources import schemas
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import RCODE_NOERROR, RCODE_NXDOMAIN

# Source label used in the refresh queue for each Evidence table.
SOURCES = ("dns", "whois", "tls", "http")
MAX_LOOKUP_AGE = timedelta(hours=72)


def due_lookups(
    names: DataFrame,
    evidence: Evidence,
    now: datetime,
    max_age: timedelta = MAX_LOOKUP_AGE,
) -> DataFrame:
    """Return the sources due for a lookup as of ``now`` for each distinct canonical ``domain`` in ``names``.

    ``reason`` is ``never`` if the source was never queried, ``failed`` if the last attempt failed, and ``stale`` if the
    last attempt is older than ``max_age``. Rows with the same domain, source and timestamp form one attempt, which
    succeeds if any row does; NXDOMAIN counts as a success. ``failures`` counts the attempts since the last success.
    Rows at or after ``now``, or with a null timestamp, are ignored.
    """
    domains, size = checkpointed(
        names.select(canonical("domain").alias("domain")).dropna().distinct()
    )
    records, *logs = evidence.about(domains, size)
    dns_succeeded = coalesce(
        col("status_code").isin(RCODE_NOERROR, RCODE_NXDOMAIN), lit(False)
    )
    source_dfs = [
        records.select(
            canonical("query_name"),
            try_multiply("timestamp_ms", lit(1000)),
            dns_succeeded,
        ),
        *(
            log.select(
                canonical("domain_name"),
                unix_micros("observed_at"),
                isnull("error_text"),
            )
            for log in logs
        ),
    ]
    tagged_dfs = (
        df.withColumn("source", lit(source)) for df, source in zip(source_dfs, SOURCES)
    )
    keys = ["domain", "source"]
    attempt_time = col("instant")
    succeeded = col("succeeded")
    attempts = (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("domain", "instant", "succeeded", "source")
        .where(attempt_time < unix_micros(lit(now)))
        .groupBy(*keys, attempt_time)
        .agg(bool_or(succeeded).alias("succeeded"))
        .checkpoint()
    )

    max_success_time = F.max(when(succeeded, attempt_time))
    latest = attempts.groupBy(*keys).agg(
        F.max(attempt_time).alias("tried"), max_success_time.alias("worked")
    )
    last_attempt = col("tried")
    last_success = col("worked")
    reason = (
        when(last_attempt.isNull(), "never")
        .when(~last_attempt.eqNullSafe(last_success), "failed")
        .when(last_attempt < unix_micros(lit(now - max_age)), "stale")
    )
    candidates = domains.withColumn("source", explode(lit(list(SOURCES)))).join(
        latest.hint("merge"), keys, "left"
    )
    queue, queue_size = checkpointed(
        candidates.withColumn("reason", reason).where(reason.isNotNull())
    )

    # Use a salted join instead of a window to avoid skew: a frequently queried domain can have very many failures.
    failure_counts = (
        skew_join(
            attempts.where(~succeeded),
            queue,
            keys,
            salt_by=attempt_time,
            table_size=queue_size,
        )
        .where(last_success.isNull() | (attempt_time > last_success))
        .groupBy(*keys)
        .count()
    )
    return queue.join(failure_counts.hint("merge"), keys, "left").select(
        *keys,
        "reason",
        timestamp_micros(last_attempt).alias("last_attempt"),
        timestamp_micros(last_success).alias("last_success"),
        zeroifnull("count").alias("failures"),
    )


def lookup_refresh_queue(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """List, for each high-risk domain, the sources whose last lookup is missing, failed or over 72 hours old."""
    columns = [*NAME_COLUMNS, "timestamp_ms", "status_code"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    tls_probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )
    http_probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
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

    tables = RuleTables(config_lists, char_pairs, suffix_rules)
    high_risk_pairs = find_high_risk_pairs(
        explode_names(records).distinct(), tables, Roles.WATCH_AS_SUSPECT
    )
    evidence = Evidence(records, lookups, tls_probes, http_probes)
    return due_lookups(
        high_risk_pairs.select(col("target").alias("domain")), evidence, now
    )


def build_case_timelines(
    verdicts: DataFrame, records: DataFrame, lookups: DataFrame, tables: RuleTables
) -> DataFrame:
    """Build a timeline for each domain whose latest non-null verdict is phishing.

    It holds the UTC dates on which the domain was ``registered``, went ``live``, raised an ``alert``, was first
    ``confirmed`` and went ``down`` permanently. Each date is null if the event never occurred.

    An alert is a high-risk pair for any raw variant of the same canonical domain, dated as in the daily run.
    ``lead_days`` is the number of days from alert to analyst confirmation. Other domains are filtered out of the
    measurements before any shuffle and are not scored.
    """
    is_phishing = col("is_phishing")
    first_confirmed_day = F.min(when(is_phishing, utc_date(unix_millis("observed_at"))))
    cases, size = checkpointed(
        verdicts.where(is_phishing.isNotNull())
        .groupBy(canonical("domain_name").alias("domain"))
        .agg(
            max_by(is_phishing, struct("observed_at", "verdict_id")).alias(
                "is_phishing"
            ),
            first_confirmed_day.alias("confirmed_day"),
        )
        .where(is_phishing & col("domain").isNotNull())
    )
    case_filter = KeyFilter(cases.select("domain"), size)

    registrations = get_latest_registrations(
        case_filter.sieve(lookups, canonical("domain_name")), ANALYSIS_TIME
    )
    registration_dates = registrations.select(
        "domain", utc_date(unix_millis("created_at")).alias("registered_day")
    )
    presence_dates = (
        detect_presence_changes(case_filter.sieve(records, canonical("query_name")))
        .groupBy("domain")
        .agg(
            F.min(when(col("change") == "new", col("day"))).alias("live_day"),
            when(max_by("change", "day") == "dropped", F.max("day")).alias("down_day"),
        )
    )
    raw_domains = (
        case_filter.sieve(explode_names(records, "file_url"), canonical("domain"))
        .groupBy("domain")
        .agg(F.min(folder_date(col("file_url"))).alias("first_date"))
        .checkpoint()
    )
    suspects = find_high_risk_pairs(raw_domains, tables).select(
        col("suspect").alias("domain")
    )
    alert_dates = (
        raw_domains.join(suspects.hint("merge"), "domain", "left_semi")
        .groupBy(canonical("domain").alias("domain"))
        .agg(F.min("first_date").alias("alert_day"))
    )

    for event_dates in (registration_dates, presence_dates, alert_dates):
        cases = cases.join(event_dates.hint("merge"), "domain", "left")
    return cases.select(
        "domain",
        *(
            f"{event}_day"
            for event in ("registered", "live", "alert", "confirmed", "down")
        ),
        datediff("confirmed_day", "alert_day").alias("lead_days"),
        datediff("down_day", "live_day").alias("lifetime_days"),
    )


def phishing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed phishing domain's timeline, with the lead time from daily alert to analyst confirmation."""
    columns = [*NAME_COLUMNS, "file_url", "timestamp_ms", "status_code"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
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
    return build_case_timelines(
        verdicts, records, lookups, RuleTables(config_lists, char_pairs, suffix_rules)
    )
