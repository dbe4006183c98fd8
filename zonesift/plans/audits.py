"""Domain audits covering TLS certificates, web pages, DNS delegations, mail policies and DNSSEC signatures."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    count_if,
    exists,
    explode,
    flatten,
    length,
    lit,
    lower,
    max_by,
    median,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    timestamp_millis,
    transform,
    trim,
    try_divide,
    try_make_timestamp,
    when,
    xxhash64,
)

from zonesift.functions.expressions import canonical, utc_date
from zonesift.operators.names import NAME_COLUMNS, with_suffix_parts
from zonesift.operators.sizes import checkpointed, measure_size
from zonesift.operators.skew import skew_join, with_group_size
from zonesift.plans.reports import (
    ANALYSIS_TIME,
    get_latest_certificates,
    get_latest_registrations,
    get_latest_responses,
    get_latest_verdicts,
)
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import RCODE_NOERROR, RCODE_NXDOMAIN

# Certificate timestamp format, e.g. "Feb  3 01:28:20 2025 GMT".
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
CERTIFICATE_TIME = r"\A([A-Za-z]{3}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9]) ([0-9]{4}) GMT\z"
MAIL_COLUMNS = ("query_name", "query_type", "mx_address", "mx_preference", "txt_text")


# Certificate and web page audits


def parse_certificate_time(text: Column) -> Column:
    """Parse a string in :data:`CERTIFICATE_TIME` format into a timestamp, returning null for invalid input."""
    month, *numeric_parts = (
        regexp_extract(text, CERTIFICATE_TIME, group) for group in range(1, 7)
    )
    day, hour, minute, second, year = (part.try_cast("int") for part in numeric_parts)
    month_number = array_position(lit(MONTHS), month).cast("int")
    return try_make_timestamp(year, month_number, day, hour, minute, second, lit("UTC"))


def certificate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each domain's latest certificate for expiry at probe time, hostname coverage and reuse across domains."""
    ensure_checkpoint_dir(spark)
    probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )

    wildcard = regexp_replace("domain", r"^[^.]*\.", "*.")
    covers_name = exists(
        "san",
        lambda san: (san["kind"] == "DNS")
        & canonical(san["val"]).isin(col("domain"), wildcard),
    )
    audited_certificates = (
        get_latest_certificates(probes)
        .where(col("has_ssl"))
        .withColumn("expires_at", parse_certificate_time(col("not_after")))
        .select(
            "domain",
            "expires_at",
            (col("expires_at") < col("probed_at")).alias("is_expired"),
            coalesce(covers_name, lit(False)).alias("covers_name"),
            "serial_number",
        )
        .checkpoint()
    )
    return with_group_size(
        audited_certificates, "serial_number", "names_on_serial", salt_by="domain"
    ).drop("serial_number")


def extract_url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info, port or trailing dots; empty if there is no ``://``."""
    host_and_port = substring_index(regexp_extract(url, "://([^/?#]*)", 1), "@", -1)
    return rtrim(lower(regexp_replace(host_and_port, r":[0-9]*\z", "")), lit("."))


def cross_domain_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that redirect to a different registered domain, and count the domains per destination."""
    ensure_checkpoint_dir(spark)
    probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    redirects = (
        get_latest_responses(probes)
        .where((F.size("redirects") > 0) & col("final_url").contains("://"))
        .select(
            "domain",
            extract_url_host(col("final_url")).alias("final_host"),
            F.size("redirects").alias("hops"),
        )
    )
    redirects_with_origin = with_suffix_parts(redirects, "domain", suffix_rules).select(
        *redirects.columns, col("registered_domain").alias("origin")
    )
    destination = col("registered_domain")
    external_redirects = (
        with_suffix_parts(redirects_with_origin, "final_host", suffix_rules)
        .where((destination != "") & (destination != col("origin")))
        .select("domain", "final_host", destination.alias("destination"), "hops")
        .checkpoint()
    )
    return with_group_size(
        external_redirects, "destination", "names_to_destination", salt_by="domain"
    )


def brand_in_page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that have a watchlist brand in their title but are not under any of that brand's watchlist domains.

    A brand's join key is the hash of its first three bytes, or of its first byte if it is shorter. A title is keyed by
    each distinct byte unigram and trigram, so it joins only to brands it could contain, and to each at most once.
    """
    probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    watchlist = config_lists.where(col("list_name") == "domains")
    brand_prefix = substring(
        col("brand").cast("binary"), 1, when(octet_length("brand") >= 3, 3).otherwise(1)
    )
    brands = (
        with_suffix_parts(watchlist, lower("entry"), suffix_rules)
        .where(col("label") != "")
        .groupBy(col("label").alias("brand"))
        .agg(collect_set("registered_domain").alias("own_domains"))
        .withColumn("key", xxhash64(brand_prefix))
    )

    def hash_ngrams(text: Column) -> Column:
        positions = sequence(lit(1), length(text))
        unigram_hashes = transform(
            positions, lambda pos: xxhash64(substring(text, pos, 1))
        )
        trigram_hashes = transform(
            positions, lambda pos: xxhash64(substring(text, pos, 3))
        )
        return array_union(unigram_hashes, trigram_hashes)

    # Pass the bytes as a lambda argument so they are reused; a binary column would be copied for every n-gram.
    title_keys = flatten(transform(array(col("shown").cast("binary")), hash_ngrams))
    titles = (
        get_latest_responses(probes)
        .where(col("title") != "")
        .select("domain", "title", lower("title").alias("shown"))
        .withColumn("key", explode(title_keys))
    )
    candidates = skew_join(
        titles, brands, ["key"], salt_by="domain", table_size=measure_size(brands)
    )
    return (
        with_suffix_parts(
            candidates.where(contains("shown", "brand")), "domain", suffix_rules
        )
        .where(~array_contains("own_domains", col("registered_domain")))
        .select(
            "domain",
            "brand",
            "title",
            contains("domain", "brand").alias("brand_in_name"),
        )
    )


# Registrar and name server audits


def registrar_abuse_share(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Aggregate new registrations, confirmed phishing and median domain age by registrar.

    The exact median keeps one counter per distinct age in days, so its state stays small for any number of domains.
    """
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )

    registrar = trim(lower("registrar"))
    return (
        get_latest_registrations(lookups, now)
        .where(col("whois_error").isNull())
        .join(get_latest_verdicts(verdicts).hint("merge"), "domain", "left")
        .groupBy(
            when(registrar != "", registrar).otherwise("unknown").alias("registrar")
        )
        .agg(
            count("*").alias("domain_count"),
            count_if("is_newly_registered").alias("new_count"),
            count("is_phishing").alias("reviewed_count"),
            count_if("is_phishing").alias("phishing_count"),
            try_divide(count_if("is_phishing"), count("is_phishing")).alias(
                "phishing_share"
            ),
            median("age_days").alias("median_age_days"),
        )
    )


def name_server_abuse_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed phishing share per name server; one abuse report to its operator can cover many domains."""
    records = read_measurements(
        spark,
        f"{data_dir}/dns_records.parquet",
        ["query_name", "query_type", "ns_address"],
    )
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )

    delegations = (
        records.where((col("query_type") == "NS") & col("ns_address").isNotNull())
        .select(
            canonical("query_name").alias("domain"),
            canonical("ns_address").alias("name_server"),
        )
        .dropna()
        .distinct()
    )
    latest_verdicts = get_latest_verdicts(verdicts)
    return (
        skew_join(
            delegations,
            latest_verdicts,
            ["domain"],
            "left",
            salt_by="name_server",
            table_size=measure_size(verdicts),
        )
        .groupBy("name_server")
        .agg(
            count("*").alias("domain_count"),
            count("is_phishing").alias("reviewed_count"),
            count_if("is_phishing").alias("phishing_count"),
        )
        .withColumn("phishing_share", try_divide("phishing_count", "reviewed_count"))
    )


def whois_name_server_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains whose WHOIS name servers differ from their most recent day of DNS NS records."""
    columns = ["query_name", "query_type", "ns_address", "timestamp_ms"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )

    normalized_servers = sort_array(
        array_distinct(array_compact(transform("name_servers", canonical)))
    )
    whois_servers = (
        get_latest_registrations(lookups, ANALYSIS_TIME)
        .select("domain", normalized_servers.alias("registered"))
        .where(F.size("registered") > 0)
    )
    dns_servers = (
        records.where((col("query_type") == "NS") & col("ns_address").isNotNull())
        .select(
            canonical("query_name").alias("domain"),
            utc_date(col("timestamp_ms")).alias("day"),
            canonical("ns_address").alias("server"),
        )
        .dropna()
        .groupBy("domain", "day")
        .agg(sort_array(collect_set("server")).alias("servers"))
        .groupBy("domain")
        .agg(max_by("servers", "day").alias("measured"))
    )
    return (
        whois_servers.join(dns_servers.hint("merge"), "domain")
        .where(col("registered") != col("measured"))
        .select(
            "domain",
            array_except("registered", "measured").alias("only_registered"),
            array_except("measured", "registered").alias("only_measured"),
            F.size(array_intersect("registered", "measured")).alias("shared_count"),
        )
    )


# DNS record audits


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling CNAME, MX and NS records, whose target does not exist and could be registered by anyone.

    A target is considered nonexistent if it returned NXDOMAIN and never resolved.
    """
    columns = [*NAME_COLUMNS, "response_name", "status_code", "timestamp_ms"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)

    nxdomain_targets, size = checkpointed(
        records.where(col("status_code").isin(RCODE_NOERROR, RCODE_NXDOMAIN))
        .groupBy(canonical("query_name").alias("target"))
        .agg(bool_and(col("status_code") == RCODE_NXDOMAIN).alias("is_dead"))
        .where(col("is_dead"))
        .select("target")
    )
    record_targets = (
        records.withColumnsRenamed(
            {"cname_name": "cname", "mx_address": "mx", "ns_address": "ns"}
        )
        .unpivot(
            ["response_name", "timestamp_ms"], ["cname", "mx", "ns"], "role", "spelled"
        )
        .withColumns(
            {"owner_name": canonical("response_name"), "target": canonical("spelled")}
        )
        .where(col("target").isNotNull() & col("owner_name").isNotNull())
        .groupBy("owner_name", "role", "target")
        .agg(timestamp_millis(F.max("timestamp_ms")).alias("last_seen"))
    )
    dangling_records = skew_join(
        record_targets,
        nxdomain_targets,
        ["target"],
        salt_by="owner_name",
        table_size=size,
    )
    return dangling_records.select("owner_name", "role", "target", "last_seen")


def summarize_mail_policies(records: DataFrame) -> DataFrame:
    """Return the mail host count, primary host and SPF/DMARC flags for each domain with an MX query."""
    is_mx_query = col("query_type") == "MX"
    domain = col("domain")
    policy = replace(lower("txt_text"), lit('"'))
    domain_records = records.withColumn("domain", canonical("query_name")).where(
        domain.isNotNull()
    )

    host_stats = (
        domain_records.where(
            is_mx_query | col("mx_address").isNotNull() | col("txt_text").isNotNull()
        )
        .groupBy("domain", canonical("mx_address").alias("host"))
        .agg(
            F.min("mx_preference").alias("preference"),
            bool_or(is_mx_query).alias("asked"),
            bool_or((policy == "v=spf1") | policy.startswith("v=spf1 ")).alias(
                "has_spf"
            ),
        )
    )
    host_sort_key = when(
        col("host").isNotNull(),
        struct(col("preference").isNull(), "preference", "host"),
    )
    domain_stats = host_stats.groupBy("domain").agg(
        count("host").alias("mail_hosts"),
        min_by("host", host_sort_key).alias("primary_host"),
        bool_or("has_spf").alias("has_spf"),
        bool_or("asked").alias("asked"),
    )
    # A domain's DMARC record is published on its _dmarc subdomain.
    dmarc_domains = (
        domain_records.where(
            col("txt_text").isNotNull()
            & domain.startswith("_dmarc.")
            & policy.startswith("v=dmarc1")
        )
        .select(
            regexp_replace(domain, r"^_dmarc\.", "").alias("domain"),
            lit(True).alias("has_dmarc"),
        )
        .distinct()
    )
    return (
        domain_stats.where(col("asked"))
        .drop("asked")
        .join(dmarc_domains.hint("merge"), "domain", "left")
        .fillna(False, ["has_spf", "has_dmarc"])
    )


def mail_policy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's mail hosts and sender policies, which determine how easily its email can be spoofed."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", MAIL_COLUMNS)
    return summarize_mail_policies(records)


def dnssec_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered domains per suffix with a DNSKEY record, a DS record, both, or an expired signature."""
    columns = [
        "query_name",
        "response_type",
        "rrsig_signature_expiration",
        "timestamp_ms",
    ]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    dnssec_flags = records.groupBy(canonical("query_name").alias("domain")).agg(
        bool_or(col("response_type") == "DNSKEY").alias("has_key"),
        bool_or(col("response_type") == "DS").alias("has_ds"),
        bool_or(col("rrsig_signature_expiration") < col("timestamp_ms") / 1000).alias(
            "has_expired"
        ),
    )
    return (
        with_suffix_parts(dnssec_flags, "domain", suffix_rules)
        .where(col("domain") == col("registered_domain"))
        .groupBy("suffix")
        .agg(
            count("*").alias("domain_count"),
            count_if("has_key").alias("with_key"),
            count_if("has_ds").alias("with_ds"),
            count_if(col("has_key") & col("has_ds")).alias("with_both"),
            count_if("has_expired").alias("with_expired_signature"),
        )
        .withColumn("secured_share", col("with_both") / col("domain_count"))
    )
