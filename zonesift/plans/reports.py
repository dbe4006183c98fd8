"""Per-domain reports on DNS records, WHOIS registrations, TLS certificates and HTTP responses, separate and joined.

Registrations, certificates, responses and verdicts are observation logs. They are deduplicated to the latest record
per domain, with ties broken by the highest id. This uses ``max_by`` rather than a window, so partial aggregation
reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Collection
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    exists,
    get,
    length,
    lit,
    lower,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    sort_array,
    split_part,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from zonesift.functions.expressions import canonical, full_days_between
from zonesift.operators.membership import KeyFilter
from zonesift.operators.names import NAME_COLUMNS, explode_names, with_suffix_parts
from zonesift.operators.sizes import Size
from zonesift.sources import schemas
from zonesift.sources.files import make_scratch_path
from zonesift.sources.measurements import read_measurements

# Default reference time for age calculations in the named queries, fixed so that results are reproducible.
ANALYSIS_TIME = datetime(2025, 1, 5, tzinfo=timezone.utc)
NEW_DOMAIN_DAYS = 30
PROTOCOLS = ("https", "http")

# Suffixes that are frequently abused because registration is free or very cheap.
ABUSED_SUFFIXES = ("tk", "ml", "ga", "cf", "gq", "top", "xyz")

# DNS record types included in a dossier.
RECORD_TYPES = """
    A AAAA AFSDB APL CAA CDNSKEY CDS CERT CNAME CSYNC DHCID DNAME DNSKEY DS EUI48 EUI64 HINFO HIP HTTPS IPSECKEY KX
    LOC MX NAPTR NS NSEC NSEC3 NSEC3PARAM OPENPGPKEY PTR RP RRSIG SIG SMIMEA SOA SRV SSHFP SVCB TLSA TXT URI
""".split()

# Failure reason by DNS status code, for queries that returned no answers.
FAILURE_REASONS = {0: "no record", 2: "server failure", 3: "no such name", 5: "refused"}

# Prefixes of general measurement columns. Any other prefix identifies the column's record type.
GENERAL_PREFIXES = frozenset(
    "file row query response timestamp worker status ad section ip ip4 ip6 as".split()
)

# Measurement columns read by the flat report (FACT_COLUMNS) and by record profiles and dossiers (ANSWER_COLUMNS).
FACT_COLUMNS = ("query_name", "query_type", "response_type", "ip4_address")
ANSWER_COLUMNS = (*FACT_COLUMNS, "status_code", "ip6_address") + tuple(
    column
    for column in (field.split()[0] for field in schemas.DNS_RECORDS.split(", "))
    if "_" in column and column.partition("_")[0] not in GENERAL_PREFIXES
)
# Metadata key for the bucket count, set on the canonical ``domain`` column of tables of current observations.
BUCKETS_METADATA_KEY = "buckets"

SECURITY_FLAGS = ("is_newly_registered", "has_ssl", "uses_cloudflare", "suspicious_tld")
REPORT_COLUMNS = (
    "domain",
    "registered_domain",
    "record_types",
    "ip_addresses",
    "registrar",
    "age_days",
    "whois_error",
    "issuer_name",
    "tls_error",
    "protocol",
    "status_code",
    "final_url",
    "title",
    *SECURITY_FLAGS,
)


def _get_bucket_count(df: DataFrame) -> int | None:
    return (
        df.schema["domain"].metadata.get(BUCKETS_METADATA_KEY)
        if "domain" in df.columns
        else None
    )


def _canonical_domain_key(df: DataFrame, name: str = "domain_name") -> Column:
    """Return the canonical domain key. Grouping by it needs no shuffle if the table is bucketed by domain."""
    return col("domain") if _get_bucket_count(df) else canonical(name)


# DNS records


def build_record_profiles(records: DataFrame) -> DataFrame:
    """Collect distinct answers per domain and query type, with the highest status as ``failure_code`` if none exist.

    Each answer is formatted as its IP address or as the space-separated values of its record type's columns.
    """
    columns_by_type: dict[str, list[Column]] = {}
    for column in records.columns:
        prefix, separator, _ = column.partition("_")
        if separator and prefix not in GENERAL_PREFIXES:
            columns_by_type.setdefault(prefix, []).append(
                records[column].cast("string")
            )

    query_type = col("query_type")
    query_type_lower = lower("query_type")
    fields = when(query_type == "A", array("ip4_address")).when(
        query_type == "AAAA", array("ip6_address")
    )
    for prefix, columns in columns_by_type.items():
        fields = fields.when(query_type_lower == prefix, array(*columns))

    answers = records.select(
        _canonical_domain_key(records, "query_name").alias("domain"),
        query_type.alias("record_type"),
        "status_code",
        when(col("response_type") == query_type, fields).alias("fields"),
    ).where(col("domain").isNotNull() & col("record_type").isNotNull())
    answer_text = when(array_max("fields").isNotNull(), array_join("fields", " "))
    profiles = answers.groupBy("domain", "record_type").agg(
        sort_array(collect_set(answer_text)).alias("record_values"),
        F.max("status_code").alias("worst_status"),
    )
    failure_code = when(F.size("record_values") == 0, col("worst_status"))
    return profiles.select(
        "domain", "record_type", "record_values", failure_code.alias("failure_code")
    )


def record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers or failure code for each queried domain and record type."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ANSWER_COLUMNS
    )
    return build_record_profiles(records)


# WHOIS registrations


def get_latest_registrations(lookups: DataFrame, now: datetime) -> DataFrame:
    """Return each domain's latest WHOIS lookup and age as of ``now``. Failed lookups only report ``whois_error``."""
    recency = struct("observed_at", "lookup_id")
    succeeded = col("error_text").isNull()
    fields = (
        "registrar",
        "created_at",
        "expiration_date",
        "updated_date",
        "name_servers",
    )
    latest = (
        lookups.withColumns(
            {
                "domain": _canonical_domain_key(lookups),
                "created_at": get("creation_date", 0),
            }
        )
        .where(col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            *(
                max_by(when(succeeded, col(field)), recency).alias(field)
                for field in fields
            ),
            max_by("error_text", recency).alias("whois_error"),
        )
    )
    age_days = full_days_between("created_at", lit(now))
    is_new = coalesce(age_days < NEW_DOMAIN_DAYS, lit(False))
    return latest.select(
        "domain",
        *fields,
        age_days.alias("age_days"),
        is_new.alias("is_newly_registered"),
        "whois_error",
    )


def whois_age(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Return the latest registration and age of each domain with a WHOIS lookup."""
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    return get_latest_registrations(lookups, now)


# TLS certificates


def _pairs_to_map(pairs: Column) -> Column:
    """Convert an ``(attr, val)`` array to a map, skipping pairs with a null and keeping the last value per key."""

    def upsert_entry(acc: Column, pair: Column) -> Column:
        other_entries = map_filter(acc, lambda attr, _: attr != pair["attr"])
        return map_concat(other_entries, create_map(pair["attr"], pair["val"]))

    valid = F.filter(
        coalesce(pairs, array()),
        lambda pair: pair["attr"].isNotNull() & pair["val"].isNotNull(),
    )
    return aggregate(valid, create_map().cast("map<string, string>"), upsert_entry)


def get_latest_certificates(probes: DataFrame) -> DataFrame:
    """Return the latest certificate for each domain. Failed probes report ``tls_error`` and no certificate fields.

    ``subject`` and ``issuer`` are converted to maps using the first pair of each distinguished name component.
    """
    recency = struct("observed_at", "probe_id")
    succeeded = col("error_text").isNull()
    fields = (
        "subject",
        "issuer",
        "cert_version",
        "serial_number",
        "not_before",
        "not_after",
        "san",
    )
    latest = (
        probes.withColumn("domain", _canonical_domain_key(probes))
        .where(col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            *(
                max_by(when(succeeded, col(field)), recency).alias(field)
                for field in fields
            ),
            F.max("observed_at").alias("probed_at"),
            max_by(succeeded, recency).alias("has_ssl"),
            max_by("error_text", recency).alias("tls_error"),
        )
    )
    map_columns = {
        column: when(
            col("has_ssl"),
            _pairs_to_map(transform(column, lambda component: get(component, 0))),
        )
        for column in ("subject", "issuer")
    }
    return latest.withColumns(map_columns).withColumns(
        {"issuer_name": col("issuer")["commonName"], "alt_names": col("san.val")}
    )


def tls_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probed domain's latest certificate, with subject and issuer as sorted ``attr=val`` strings."""
    probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )
    subject_pairs, issuer_pairs = (
        sort_array(
            transform(
                map_entries(column),
                lambda pair: concat_ws("=", pair["key"], pair["value"]),
            )
        )
        for column in ("subject", "issuer")
    )
    return get_latest_certificates(probes).select(
        "domain",
        subject_pairs.alias("subject_pairs"),
        issuer_pairs.alias("issuer_pairs"),
        "issuer_name",
        "cert_version",
        "serial_number",
        "not_before",
        "not_after",
        "alt_names",
        "tls_error",
    )


# HTTP responses


def extract_page_title(body: Column) -> Column:
    """Extract the raw text from the first literal ``<title>`` to the next title tag or the end; null if absent."""
    after_tag = split_part(body, lit("<title>"), lit(2))
    return when(body.contains("<title>"), substring_index(after_tag, "</title>", 1))


def get_latest_responses(probes: DataFrame) -> DataFrame:
    """Return the latest response for each domain, preferring HTTPS and falling back to HTTP.

    Unprefixed columns hold the selected response; each protocol's fields are also available with its name as a prefix.
    Bodies are reduced to their length and title before the shuffle.
    """
    succeeded = col("error_text").isNull()
    omitted_chars = (
        zeroifnull("omitted_chars") if "omitted_chars" in probes.columns else lit(0)
    )
    has_cloudflare_header = exists(
        "headers", lambda header: lower(header["val"]).contains("cloudflare")
    )
    observations = probes.select(
        _canonical_domain_key(probes).alias("domain"),
        *(
            when(col("protocol") == protocol, struct("observed_at", "probe_id")).alias(
                f"{protocol}_recency"
            )
            for protocol in PROTOCOLS
        ),
        "status_code",
        "final_url",
        "headers",
        col("history").alias("redirects"),
        (length("body") + omitted_chars).try_cast("int").alias("content_length"),
        extract_page_title(col("body")).alias("title"),
        succeeded.alias("answered"),
        col("error_text").alias("error"),
        (succeeded & has_cloudflare_header).alias("proxied"),
    ).where(col("domain").isNotNull())

    fields = ("status_code", "final_url", "redirects", "content_length", "title")
    latest_by_protocol = observations.groupBy("domain").agg(
        *(
            max_by(field, f"{protocol}_recency").alias(f"{protocol}_{field}")
            for protocol in PROTOCOLS
            for field in (*fields, "headers", "answered", "error")
        ),
        max_by("proxied", "https_recency").alias("uses_cloudflare"),
    )
    https_ok = col("https_answered")
    http_ok = col("http_answered")
    response_columns = {
        field: when(https_ok, col(f"https_{field}")).when(http_ok, col(f"http_{field}"))
        for field in fields
    }
    response_columns["protocol"] = when(https_ok, "https").when(http_ok, "http")
    response_columns["http_error"] = when(https_ok, None).otherwise(col("http_error"))
    return latest_by_protocol.withColumns(response_columns)


def http_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest response for each probed domain, preferring HTTPS."""
    probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )
    return get_latest_responses(probes).select(
        "domain",
        "protocol",
        "status_code",
        "final_url",
        col("redirects.url").alias("redirect_urls"),
        col("redirects.status_code").alias("redirect_codes"),
        "content_length",
        "title",
        "https_error",
        "http_error",
    )


# Verdicts


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each domain as ``is_phishing`` and ``decided_at``."""
    return (
        verdicts.withColumn("domain", canonical("domain_name"))
        .where(col("domain").isNotNull() & col("is_phishing").isNotNull())
        .groupBy("domain")
        .agg(
            max_by("is_phishing", struct("observed_at", "verdict_id")).alias(
                "is_phishing"
            ),
            F.max("observed_at").alias("decided_at"),
        )
    )


# Combined reports


class Evidence(NamedTuple):
    """The four source tables of a domain report."""

    dns_records: DataFrame
    whois_lookups: DataFrame
    tls_probes: DataFrame
    http_probes: DataFrame

    def about(self, names: DataFrame, size: Size) -> "Evidence":
        """Pre-filter each table to ``names`` before any shuffle, without affecting the reports for those domains.

        ``size`` is an upper bound on the size of ``names``. If they are too large to broadcast, a Bloom filter is
        broadcast instead, so a few false positives may remain.
        """
        key_filter = KeyFilter(names.select(canonical("domain")), size)
        logs = (key_filter.sieve(log, _canonical_domain_key(log)) for log in self[1:])
        return Evidence(
            key_filter.sieve(
                self.dns_records, _canonical_domain_key(self.dns_records, "query_name")
            ),
            *logs,
        )


def build_domain_facts(
    names: DataFrame,
    evidence: Evidence,
    suffix_rules: DataFrame,
    now: datetime,
    abused_suffixes: Collection[str] = ABUSED_SUFFIXES,
) -> DataFrame:
    """Build one wide row per distinct canonical name in the ``domain`` column of ``names``, as of ``now``.

    A failed or missing source leaves its own columns null without affecting the others. Select only the columns you
    need, such as :data:`REPORT_COLUMNS`, so that Spark can prune unused columns and joins.
    """
    domains = (
        names.select(canonical("domain").alias("domain"))
        .where(col("domain").isNotNull())
        .distinct()
    )
    if num_buckets := _get_bucket_count(evidence.dns_records):
        domains = domains.repartition(num_buckets, "domain")
    is_answer = col("response_type") == col("query_type")
    answers = (
        evidence.dns_records.where(is_answer | col("ip4_address").isNotNull())
        .groupBy(
            _canonical_domain_key(evidence.dns_records, "query_name").alias("domain")
        )
        .agg(
            sort_array(collect_set(when(is_answer, col("response_type")))).alias(
                "record_types"
            ),
            sort_array(collect_set("ip4_address")).alias("ip_addresses"),
        )
    )
    return (
        with_suffix_parts(domains, "domain", suffix_rules)
        .join(answers.hint("merge"), "domain", "left")
        .join(
            get_latest_registrations(evidence.whois_lookups, now).hint("merge"),
            "domain",
            "left",
        )
        .join(
            get_latest_certificates(evidence.tls_probes).hint("merge"), "domain", "left"
        )
        .join(
            get_latest_responses(evidence.http_probes).hint("merge"), "domain", "left"
        )
        .fillna(False, ["is_newly_registered", "has_ssl", "uses_cloudflare"])
        .withColumns(
            {
                "record_types": coalesce("record_types", array()),
                "ip_addresses": coalesce("ip_addresses", array()),
                "suspicious_tld": col("suffix").isin(*abused_suffixes),
            }
        )
    )


def domain_report(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Return one row per measured domain with its DNS, WHOIS, TLS and HTTP details and security flags."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", [*NAME_COLUMNS, *FACT_COLUMNS]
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

    names = explode_names(records, strip_dots=())
    facts = build_domain_facts(
        names, Evidence(records, lookups, tls_probes, http_probes), suffix_rules, now
    )
    return facts.select(*REPORT_COLUMNS)


def security_checks(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Return each measured domain's flags for recent registration, TLS, Cloudflare use and a suspicious TLD."""
    return domain_report(spark, data_dir, now=now).select("domain", *SECURITY_FLAGS)


def _build_response_struct(protocol: str) -> Column:
    """Build the dossier struct with a protocol's response or error; null if the protocol was never probed."""
    succeeded = col(f"{protocol}_answered")
    error = col(f"{protocol}_error")
    response = {
        "status_code": col(f"{protocol}_status_code"),
        "headers": _pairs_to_map(col(f"{protocol}_headers")),
        "redirect_history": col(f"{protocol}_redirects"),
        "final_url": col(f"{protocol}_final_url"),
        "content_length": col(f"{protocol}_content_length"),
        "title": col(f"{protocol}_title"),
    }
    fields = [when(succeeded, value).alias(field) for field, value in response.items()]
    return when(succeeded | error.isNotNull(), struct(*fields, error.alias("error")))


def dossiers(
    names: DataFrame, evidence: Evidence, suffix_rules: DataFrame, now: datetime
) -> DataFrame:
    """Extend :func:`build_domain_facts` with a ``dossier`` column holding the full report as a nested struct."""
    code = col("failure_code")
    reason = when(code.isNull(), "timed out")
    for known_code, description in FAILURE_REASONS.items():
        reason = reason.when(code == known_code, description)
    reason = reason.otherwise(concat(lit("status "), code.cast("string")))
    records = evidence.dns_records.where(col("query_type").isin(RECORD_TYPES))
    profiles = build_record_profiles(records)
    # Failed live lookups have a resolver error message instead of a status code.
    if "error_text" in records.columns:
        by_query = records.groupBy(
            canonical("query_name").alias("domain"),
            col("query_type").alias("record_type"),
        )
        profiles = profiles.join(
            by_query.agg(F.max("error_text").alias("error_text")),
            ["domain", "record_type"],
        )
        reason = coalesce("error_text", reason)
    failure = when(F.size("record_values") == 0, struct("record_type", reason))
    dns_maps = profiles.groupBy("domain").agg(
        map_from_entries(collect_list(struct("record_type", "record_values"))).alias(
            "answers"
        ),
        map_from_entries(sort_array(collect_list(failure))).alias("dns_errors"),
    )

    all_types = lit(RECORD_TYPES)
    all_answers = transform(
        all_types, lambda record_type: coalesce(col("answers")[record_type], array())
    )
    dossier = struct(
        "domain",
        lit(now.isoformat()).alias("analysis_timestamp"),
        struct(
            "subdomain", col("label").alias("domain"), "suffix", "registered_domain"
        ).alias("domain_parts"),
        map_from_arrays(all_types, all_answers).alias("dns_records"),
        "dns_errors",
        "ip_addresses",
        struct(
            "registrar",
            col("created_at").alias("creation_date"),
            "expiration_date",
            col("updated_date").alias("last_updated"),
            "name_servers",
            "age_days",
        ).alias("whois_info"),
        col("whois_error").alias("whois_info_error"),
        struct(
            "subject",
            "issuer",
            col("cert_version").alias("version"),
            col("serial_number").alias("serialNumber"),
            col("not_before").alias("notBefore"),
            col("not_after").alias("notAfter"),
            col("alt_names").alias("subjectAltName"),
        ).alias("ssl_info"),
        col("tls_error").alias("ssl_info_error"),
        struct(
            *(
                _build_response_struct(protocol).alias(protocol)
                for protocol in PROTOCOLS
            )
        ).alias("http_info"),
        struct(*SECURITY_FLAGS).alias("security_checks"),
    )
    facts = build_domain_facts(names, evidence, suffix_rules, now).join(
        dns_maps.hint("merge"), "domain", "left"
    )
    return facts.withColumn("dossier", dossier)


def write_domain_reports(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Write a nested JSON dossier for each measured domain and return an index of the written documents."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ANSWER_COLUMNS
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

    names = explode_names(records, strip_dots=())
    evidence = Evidence(records, lookups, tls_probes, http_probes)
    documents = dossiers(names, evidence, suffix_rules, now).select("dossier.*")
    output_path = make_scratch_path(spark, "dossiers")
    documents.write.json(output_path, ignoreNullFields=False)

    written_documents = spark.read.schema(documents.schema).json(output_path)
    return written_documents.select(
        "domain",
        "domain_parts.registered_domain",
        F.size("dns_records").alias("record_type_count"),
        map_keys(
            map_filter("dns_records", lambda _, answers: F.size(answers) > 0)
        ).alias("answered_types"),
        "ip_addresses",
        "whois_info.registrar",
        "whois_info.age_days",
        col("ssl_info.serialNumber").alias("serial_number"),
        col("http_info.https.status_code").alias("https_status"),
        col("http_info.http.status_code").alias("http_status"),
        "security_checks.*",
    )
