"""End-to-end detection pipelines: scans and their reports, incremental rescoring, and analyst review queues.

The detection rules are defined in :mod:`zonesift.plans.detection`. Each report is a directory of JSON Lines files,
which avoids writing through a single task.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    min_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    rtrim,
    sort_array,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from zonesift.functions.expressions import canonical
from zonesift.operators.names import NAME_COLUMNS, QUERY_NAME_ONLY, explode_names
from zonesift.operators.sizes import checkpointed, measure_size
from zonesift.operators.skew import SALTS_PER_TASK, skew_join, get_task_count
from zonesift.plans.detection import (
    HIGH_RISK_SCORE,
    PAIR_POINTS,
    PAIR_SCHEMA,
    Roles,
    RuleTables,
    find_high_risk_pairs,
    score_pairs,
    scored_pairs,
    with_suspect_scores,
)
from zonesift.plans.international import with_ascii_rules
from zonesift.plans.reports import (
    ANALYSIS_TIME,
    ANSWER_COLUMNS,
    SECURITY_FLAGS,
    Evidence,
    get_latest_registrations,
    get_latest_responses,
    get_latest_verdicts,
    dossiers,
)
from zonesift.sources import schemas
from zonesift.sources.files import BatchLog, ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_measurements

REVIEW_QUEUE_SIZE = 20
RESULT_COLUMNS = (
    "domain",
    "is_suspicious",
    "score",
    "detected_patterns",
    "matched_targets",
    "high_risk_targets",
)
STORED_PAIR_SCHEMA = f"{PAIR_SCHEMA}, version int"


# Readers for hand-maintained scan inputs


def read_json_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read JSON documents such as ``{"keywords": ["login", "pay"]}`` into a ``config_lists`` table.

    ``paths`` maps each key to its file. A missing key yields an empty list; malformed JSON raises an error.
    """
    dfs = []
    for key, path in paths.items():
        document = spark.read.json(
            path, schema=f"`{key}` array<string>", multiLine=True, mode="FAILFAST"
        )
        dfs.append(
            document.select(lit(key).alias("list_name"), explode(key).alias("entry"))
        )
    return reduce(DataFrame.unionByName, dfs)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a Public Suffix List file into a ``suffix_rules`` table, excluding private domains.

    The list stores internationalized suffixes in Unicode, so each also gets a Punycode rule to match DNS names.
    """
    document = spark.read.text(path, wholetext=True)
    public_section = substring_index("value", "===BEGIN PRIVATE DOMAINS===", 1)
    rules = explode(regexp_extract_all(public_section, lit(r"(?m)^([^\s/]+)")))
    return with_ascii_rules(document.select(rules.alias("rule_text")))


# Scans


class ScanResult(NamedTuple):
    """Scan output: one ``results`` row per suspect and the underlying scored ``pairs``."""

    results: DataFrame
    pairs: DataFrame
    total_domains: int


def scan_measurements(
    spark: SparkSession,
    path: str,
    tables: RuleTables,
    report_folder: str,
    now: datetime,
    roles: Roles = Roles.WATCH_AS_SUSPECT,
    strip_dots: Collection[str] = QUERY_NAME_ONLY,
) -> ScanResult:
    """Score all domains in the measurement files at ``path`` against the watchlist and write a report.

    Nothing is written if there are no input files. The report's ``summary`` holds the analysis date, the observed
    domain count and the watchlist. It is written last, so it also serves as a completion marker.

    When watchlist entries are the suspects, the summary includes each entry's result. An entry may match a large share
    of all domains, so its matches are written to ``matches``, one per line, rather than nested. When observed domains
    are the suspects, ``results`` has one line per domain with nested matches, bounded by the watchlist size.
    """
    records = read_measurements(spark, path, NAME_COLUMNS)
    names, size = checkpointed(explode_names(records, strip_dots=strip_dots).distinct())
    total_domains = size.rows
    watchlist = (
        tables.config_lists.where(
            (col("list_name") == "domains") & col("entry").isNotNull()
        )
        .select(col("entry").alias("domain"))
        .distinct()
    )
    pairs = scored_pairs(names, tables, roles)
    summary = [
        lit(f"{now:%Y-%m-%d %H:%M:%S}").alias("analysis_date"),
        lit(total_domains).alias("total_domains"),
        sort_array(collect_list("domain")).alias("target_domains"),
    ]

    if roles is Roles.WATCH_AS_SUSPECT:
        pairs = pairs.checkpoint()
        pairs.withColumnRenamed("suspect", "domain").write.json(
            f"{report_folder}/matches"
        )
        results = (
            with_suspect_scores(watchlist, pairs, tables)
            .select(*RESULT_COLUMNS)
            .checkpoint()
        )
        by_entry = map_from_entries(
            sort_array(collect_list(struct("domain", struct(*RESULT_COLUMNS))))
        )
        results.coalesce(1).agg(
            *summary, by_entry.alias("suspicious_domains")
        ).write.json(f"{report_folder}/summary")
        return ScanResult(results, pairs, total_domains)

    matches = sort_array(collect_list(struct("target", "patterns", "similarity_score")))
    results = (
        with_suspect_scores(names, pairs, tables, matches.alias("matches"))
        .select(
            *RESULT_COLUMNS,
            "best_pair_score",
            coalesce("matches", array()).alias("matches"),
        )
        .checkpoint()
    )
    by_target = map_from_arrays("matches.target", "matches")
    results.select(*RESULT_COLUMNS, by_target.alias("target_similarity")).write.json(
        f"{report_folder}/results"
    )
    watchlist.agg(*summary).write.json(f"{report_folder}/summary")
    result_pairs = results.select(
        col("domain").alias("suspect"), inline("matches")
    ).select(*pairs.columns)
    return ScanResult(results, result_pairs, total_domains)


def phishing_scan(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Run a scan with watchlist entries as suspects and observed domains as targets, and write the report."""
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
    report_folder = make_scratch_path(spark, "scan")
    scan = scan_measurements(
        spark, f"{data_dir}/dns_records.parquet", tables, report_folder, now
    )
    return scan.results.withColumn(
        "total_domains", lit(scan.total_domains).cast("long")
    )


def lookalike_scan(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Scan observed domains (trailing dots stripped) as suspects against the watchlist, and write the report."""
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    scan = scan_measurements(
        spark,
        f"{data_dir}/dns_records.parquet",
        RuleTables(config_lists, char_pairs, suffix_rules),
        make_scratch_path(spark, "scan"),
        now,
        roles=Roles.FOUND_AS_SUSPECT,
        strip_dots=NAME_COLUMNS,
    )
    targets = col("matches.target").alias("targets")
    return scan.results.select(
        "domain",
        "is_suspicious",
        "score",
        "detected_patterns",
        targets,
        "best_pair_score",
    )


def write_high_risk_report(
    pairs: DataFrame,
    evidence: Evidence,
    suffix_rules: DataFrame,
    report_folder: str,
    now: datetime,
    roles: Roles = Roles.WATCH_AS_SUSPECT,
) -> DataFrame:
    """Write high-risk pairs by descending score with each observed domain's dossier. Skip the write if there are none.

    Returns the pairs as ``watch_entry`` and ``domain``, with all domain report columns.
    """
    high_risk_pairs, size = checkpointed(
        pairs.where(col("similarity_score") >= HIGH_RISK_SCORE)
        .withColumnsRenamed({roles.watched: "watch_entry", roles.found: "spelled"})
        .withColumn("domain", canonical("spelled"))
    )
    reports = dossiers(
        high_risk_pairs, evidence.about(high_risk_pairs, size), suffix_rules, now
    )
    enriched_pairs = (
        high_risk_pairs.join(reports.hint("merge"), "domain", "left")
        .drop("domain")
        .withColumnRenamed("spelled", "domain")
        .checkpoint()
    )
    if size.rows:
        documents = enriched_pairs.select(
            lit(f"{now:%Y-%m-%d %H:%M:%S}").alias("analysis_date"),
            "watch_entry",
            "domain",
            "patterns",
            "similarity_score",
            col("dossier").alias("detailed_analysis"),
        )
        sorted_documents = documents.orderBy(
            desc("similarity_score"), "domain", "watch_entry"
        )
        sorted_documents.write.json(report_folder, ignoreNullFields=False)
    return enriched_pairs


def high_risk_report(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Write the high-risk pairs of :func:`phishing_scan` with dossiers, and return them with domain report columns."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ANSWER_COLUMNS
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
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    tls_probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )
    http_probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )

    names = explode_names(records).distinct()
    tables = RuleTables(config_lists, char_pairs, suffix_rules)
    pairs = find_high_risk_pairs(names, tables, Roles.WATCH_AS_SUSPECT)
    evidence = Evidence(records, lookups, tls_probes, http_probes)
    report = write_high_risk_report(
        pairs, evidence, suffix_rules, make_scratch_path(spark, "high-risk"), now
    )
    detail_columns = (
        "ip_addresses",
        "registrar",
        "age_days",
        "issuer_name",
        "title",
        *SECURITY_FLAGS,
    )
    return report.select(
        "watch_entry", "domain", "patterns", "similarity_score", *detail_columns
    )


def rescore(names: DataFrame, tables: RuleTables, store: str) -> DataFrame:
    """Sync the stored pairs for a fixed set of ``names`` with the watchlist, scoring only new entries.

    Each scored entry also has a marker row with a null suspect. This commits the watchlist atomically with its pairs
    and records that an entry was scored even if it had no matches.

    Returns every pair stored before or after the update, with the store ``version`` in which it was scored and
    ``change`` set to ``kept``, ``added`` or ``removed``.
    """
    spark = names.sparkSession
    batch_log = BatchLog(spark, store)
    version = len(batch_log.batches()) + 1
    existing = spark.read.schema(STORED_PAIR_SCHEMA).parquet(*batch_log.folders())

    is_watchlist_entry = col("list_name") == "domains"
    is_pair = col("suspect").isNotNull()
    watchlist = (
        tables.config_lists.where(is_watchlist_entry)
        .select(col("entry").alias("target"))
        .dropna()
        .distinct()
    )
    size = measure_size(watchlist)
    new_targets = watchlist.join(existing.where(~is_pair), "target", "left_anti")
    retained = skew_join(
        existing, watchlist, ["target"], "left_semi", salt_by="suspect", table_size=size
    )
    removed = skew_join(
        existing, watchlist, ["target"], "left_anti", salt_by="suspect", table_size=size
    )

    incremental_config = tables.config_lists.where(~is_watchlist_entry).unionByName(
        new_targets.select(
            lit("domains").alias("list_name"), col("target").alias("entry")
        )
    )
    inserted = (
        scored_pairs(
            names,
            RuleTables(incremental_config, tables.char_pairs, tables.suffix_rules),
        )
        .unionByName(new_targets, allowMissingColumns=True)
        .withColumn("version", lit(version))
    )
    with batch_log.commit(str(version), replaces_table=True) as output_path:
        retained.unionByName(inserted).write.parquet(output_path)

    updated = spark.read.schema(STORED_PAIR_SCHEMA).parquet(*batch_log.folders())
    return (
        updated.withColumn(
            "change", when(col("version") == version, "added").otherwise("kept")
        )
        .unionByName(removed.withColumn("change", lit("removed")))
        .where(is_pair)
    )


# Analyst review queues and metrics


def get_top_lookalikes(pairs: DataFrame, limit: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """Return the top-scoring suspects for each target, excluding the target itself and its subdomains.

    Pairs may be heavily skewed by target, so they are salted and ranked in two stages. Only the top ``limit`` rows
    per salt reach the task that computes a target's final ranking.
    """
    dot = lit(".")
    suspect, target = (
        concat(dot, rtrim(lower(column), dot)) for column in ("suspect", "target")
    )
    num_salts = SALTS_PER_TASK * get_task_count(pairs.sparkSession)
    sort_order = [desc("similarity_score"), asc("suspect")]
    salt_window = Window.partitionBy("target", "salt")
    target_window = Window.partitionBy("target")
    top_per_salt = (
        pairs.where(~suspect.endswith(target))
        .withColumn("salt", pmod(xxhash64("suspect"), num_salts))
        .withColumn("place", row_number().over(salt_window.orderBy(*sort_order)))
        .withColumn("salt_size", count("*").over(salt_window))
        .where(col("place") <= limit)
    )
    ranked = top_per_salt.select(
        "target",
        row_number().over(target_window.orderBy(*sort_order)).alias("rank"),
        "suspect",
        "patterns",
        "similarity_score",
        F.sum(when(col("place") == 1, col("salt_size")))
        .over(target_window)
        .alias("candidates"),
    )
    return ranked.where(col("rank") <= limit)


def top_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst review queue: the 20 top-scoring lookalikes for each watchlist domain."""
    return get_top_lookalikes(score_pairs(spark, data_dir))


def brand_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct suspects by watchlist domain and rule, with subtotals for each and a grand total.

    Scored pairs are already partitioned by suspect. Unlike ``cube``, exploding each pair into its grouping sets keeps
    that partitioning, so suspects are deduplicated per group without a shuffle and distinct counts become plain counts.
    """
    total_marker = lit(None).cast("string")
    per_suspect = (
        score_pairs(spark, data_dir)
        .withColumn("pattern", explode(array_append("patterns", total_marker)))
        .withColumn("target", explode(array("target", total_marker)))
        .groupBy("target", "pattern", "suspect")
        .agg(F.max("similarity_score").alias("score"))
    )
    aggregated = per_suspect.groupBy("target", "pattern").agg(
        count("*").alias("suspect_count"),
        count_if(col("score") >= HIGH_RISK_SCORE).alias("high_risk_count"),
        F.max("score").alias("max_score"),
    )
    has_target = col("target").isNotNull()
    has_pattern = col("pattern").isNotNull()
    level = (
        when(has_target & has_pattern, "target_pattern")
        .when(has_target, "target")
        .when(has_pattern, "pattern")
        .otherwise("all")
    )
    return aggregated.select(level.alias("level"), "*")


def score_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against analyst verdicts at each possible pair score threshold."""
    verdict_log = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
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

    verdicts = get_latest_verdicts(verdict_log)
    best_scores = (
        scored_pairs(verdicts, RuleTables(config_lists, char_pairs, suffix_rules))
        .groupBy(col("suspect").alias("domain"))
        .agg(F.max("similarity_score").alias("threshold"))
    )
    thresholds = spark.range(sum(PAIR_POINTS.values()) + 1).select(
        col("id").cast("int").alias("threshold")
    )
    histogram = (
        verdicts.join(best_scores.hint("merge"), "domain", "left")
        .fillna(0, ["threshold"])
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            count_if("is_phishing").alias("phishing"),
            count_if(~col("is_phishing")).alias("harmless"),
        )
    )

    # The histogram has one row per possible score, so these windows need no partitioning.
    flagged_window = Window.orderBy(desc("threshold"))
    unflagged_window = flagged_window.rowsBetween(1, Window.unboundedFollowing)
    tp = col("true_positives")
    fp = col("false_positives")
    fn = col("false_negatives")
    return (
        histogram.select(
            "threshold",
            F.sum("phishing").over(flagged_window).alias("true_positives"),
            F.sum("harmless").over(flagged_window).alias("false_positives"),
            F.sum("phishing").over(unflagged_window).alias("false_negatives"),
        )
        .where(col("threshold") > 0)
        .withColumn("precision", try_divide(tp, tp + fp))
        .withColumn("recall", try_divide(tp, tp + fn))
    )


def fresh_lookalike_triage(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Return takedown candidates: high-risk lookalikes registered in the last 30 days, with their active services."""
    records = read_measurements(
        spark,
        f"{data_dir}/dns_records.parquet",
        [*NAME_COLUMNS, "ip4_address", "ip6_address"],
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
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    http_probes = spark.read.schema(schemas.HTTP_PROBES).parquet(
        f"{data_dir}/http_probes.parquet"
    )

    pairs = find_high_risk_pairs(
        explode_names(records).distinct(),
        RuleTables(config_lists, char_pairs, suffix_rules),
    )
    suspects = pairs.groupBy(canonical("suspect").alias("domain")).agg(
        min_by("target", struct(-col("similarity_score"), "target")).alias(
            "best_target"
        ),
        F.max("similarity_score").alias("best_score"),
    )
    newly_registered = get_latest_registrations(lookups, now).where(
        col("is_newly_registered")
    )

    has_address = (col("ip4_address") != "") | (col("ip6_address") != "")
    services = (
        records.where(has_address | col("mx_address").isNotNull())
        .groupBy(canonical("query_name").alias("domain"))
        .agg(
            bool_or(has_address).alias("has_address"),
            bool_or(canonical("mx_address").isNotNull()).alias("has_mail"),
        )
    )
    pages = get_latest_responses(http_probes).select(
        "domain", (col("status_code") == 200).alias("serves_page")
    )
    return (
        suspects.join(
            newly_registered.select("domain", "registrar", "age_days").hint("merge"),
            "domain",
        )
        .join(services.hint("merge"), "domain", "left")
        .join(pages.hint("merge"), "domain", "left")
        .fillna(False, ["has_address", "has_mail", "serves_page"])
    )


def certificate_name_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-risk lookalikes in certificate subject alternative names, including those never queried in DNS."""
    ensure_checkpoint_dir(spark)
    probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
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

    san_domains = (
        probes.where(col("error_text").isNull())
        .select("probe_id", inline("san"))
        .withColumn("domain", canonical(regexp_replace("val", r"^\*\.", "")))
        .where((col("kind") == "DNS") & col("domain").isNotNull())
        .groupBy("domain")
        .agg(count_distinct("probe_id").alias("probe_count"))
        .checkpoint()
    )
    queried = (
        records.select(canonical("query_name").alias("suspect"))
        .distinct()
        .withColumn("in_dns", lit(True))
    )
    return (
        find_high_risk_pairs(
            san_domains, RuleTables(config_lists, char_pairs, suffix_rules)
        )
        .join(
            san_domains.withColumnRenamed("domain", "suspect").hint("merge"), "suspect"
        )
        .join(queried.hint("merge"), "suspect", "left")
        .fillna(False, ["in_dns"])
        .select(
            "target", "suspect", "patterns", "similarity_score", "probe_count", "in_dns"
        )
    )
