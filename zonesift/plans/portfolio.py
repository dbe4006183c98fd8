"""Searches where both sides are large: an entire portfolio of protected domains, or all measured labels at once.

A portfolio is a table of ``(owner_id, domain_name)``. Names on both sides are parsed using public-suffix rules.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    lower,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from zonesift.functions.expressions import (
    has_adjacent_keyword,
    canonical,
    has_token,
    swap_adjacent_chars,
    full_days_between,
)
from zonesift.operators.components import connected_components
from zonesift.operators.membership import BloomFilter, KeyFilter
from zonesift.operators.names import get_registered_names
from zonesift.operators.sizes import (
    Size,
    checkpointed,
    build_size_aggregates,
    measure_size,
    write_and_measure,
)
from zonesift.operators.skew import fits_broadcast, skew_join, get_task_count
from zonesift.operators.text_keys import (
    BUDGET_COLUMNS,
    MAX_LENGTH_DIFFERENCE,
    refine_typo_keys,
    with_substring_keys,
    with_typo_keys,
    with_typo_verdict,
)
from zonesift.plans.audits import (
    MAIL_COLUMNS,
    parse_certificate_time,
    summarize_mail_policies,
)
from zonesift.plans.reports import (
    ANALYSIS_TIME,
    get_latest_certificates,
    get_latest_registrations,
)
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_measurements
from zonesift.sources.schemas import RCODE_NOERROR

# Keys shared by more protected domains than this, such as a common ending, are made more selective before the join.
# Keys that are still hot after MAX_KEY_REFINEMENTS rounds belong to near-identical labels and are joined as is.
HOT_KEY_THRESHOLD = 256
MAX_KEY_REFINEMENTS = 2
MAX_LABEL_LENGTH = 63
MIN_TRIGRAM_SIMILARITY = Fraction(3, 5)
CHANGE_KINDS = ("confusable", "keyboard", "omission", "swap")
RENEWAL_DAYS = 30


# Typosquatting


def _join_on_typo_keys(
    targets: DataFrame, size: Size, suspects: DataFrame
) -> DataFrame:
    """Join ``suspects`` to ``targets`` on their typo keys. ``size`` is an upper bound on the size of ``targets``.

    Each suspect has dozens of keys, few of which match a target. When the targets are too large to broadcast,
    a Bloom filter of their keys is broadcast instead, and only the suspect keys that pass it are shuffled.
    """
    spark = targets.sparkSession
    targets = targets.drop("rest")
    suspects = suspects.drop(*BUDGET_COLUMNS)
    if fits_broadcast(spark, size):
        return suspects.join(broadcast(targets), "key")
    bloom = BloomFilter(targets.select("key"), size.rows)
    hits, _ = write_and_measure(
        bloom.sieve(suspects, col("key")), make_scratch_path(spark, "shared-typo-keys")
    )
    return skew_join(
        hits,
        targets,
        ["key"],
        salt_by="suspect",
        key_counts=hits.groupBy("key").count(),
    )


def _find_typo_candidates(
    targets: DataFrame, suspects: DataFrame, crowded_key: int, refinements: int
) -> DataFrame:
    """Join both sides on their typo keys, first splitting hot keys by the remainder of each label."""
    targets, size = write_and_measure(
        targets, make_scratch_path(targets.sparkSession, "typo-keys")
    )
    if not refinements:
        return _join_on_typo_keys(targets, size, suspects)
    hot_keys, hot_size = checkpointed(
        targets.groupBy("key").count().where(col("count") > crowded_key).select("key")
    )
    if not hot_size.rows:
        return _join_on_typo_keys(targets, size, suspects)

    cold_targets = skew_join(
        targets, hot_keys, ["key"], "left_anti", salt_by="target", table_size=hot_size
    )
    hot_targets = skew_join(
        targets, hot_keys, ["key"], "left_semi", salt_by="target", table_size=hot_size
    )
    hot_suspects = skew_join(
        suspects, hot_keys, ["key"], "left_semi", salt_by="suspect", table_size=hot_size
    )
    refined_candidates = _find_typo_candidates(
        refine_typo_keys(hot_targets, "target"),
        refine_typo_keys(hot_suspects, "suspect"),
        crowded_key,
        refinements - 1,
    )
    return _join_on_typo_keys(cold_targets, size, suspects).unionByName(
        refined_candidates
    )


def portfolio_typosquats(
    spark: SparkSession, data_dir: str, *, crowded_key: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find queried registered domains whose label is a typo of a protected label, flagging same-owner pairs."""
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
    )
    portfolio = spark.read.schema(schemas.BRAND_PORTFOLIO).parquet(
        f"{data_dir}/brand_portfolio.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )

    owned = (
        get_registered_names(portfolio, "domain_name", suffix_rules, "owner_id")
        .select(
            "owner_id",
            col("registered_domain").alias("target"),
            col("label").alias("target_label"),
        )
        .distinct()
        .checkpoint()
    )
    max_length, *size = owned.agg(
        zeroifnull(F.max(length("target_label"))), *build_size_aggregates(owned)
    ).first()
    queried = (
        get_registered_names(records, "query_name", suffix_rules)
        .select(
            col("registered_domain").alias("suspect"),
            col("label").alias("suspect_label"),
        )
        .distinct()
        .checkpoint()
    )
    targets = (
        owned.drop("owner_id")
        .distinct()
        .repartition(get_task_count(spark), xxhash64("target"))
    )
    suspects = queried.where(
        length("suspect_label") <= max_length + MAX_LENGTH_DIFFERENCE
    )
    # Repartition by a hash rather than the name itself to force a shuffle for the final distinct. Spark 4.1 would
    # otherwise skip it, assuming the nested unions below preserve their partitioning, and return duplicate pairs.
    suspects = suspects.repartition(get_task_count(spark), xxhash64("suspect"))
    candidates = _find_typo_candidates(
        with_typo_keys(targets, "target", exact_if_short=True),
        with_typo_keys(suspects, "suspect", exact_if_short=True),
        crowded_key,
        MAX_KEY_REFINEMENTS,
    )
    pairs = (
        with_typo_verdict(candidates, char_pairs)
        .where(col("is_typo") & (col("target") != col("suspect")))
        .select("target", "suspect", "edit_distance")
        .checkpoint()
    )

    suspect_owners = owned.select(col("target").alias("suspect"), "owner_id")
    same_owner_pairs = (
        skew_join(
            pairs, suspect_owners, ["suspect"], salt_by="target", table_size=Size(*size)
        )
        .join(owned.hint("merge"), ["target", "owner_id"], "left_semi")
        .select("target", "suspect", lit(True).alias("same_owner"))
        .distinct()
    )
    return (
        pairs.join(same_owner_pairs.hint("merge"), ["target", "suspect"], "left")
        .fillna(False, ["same_owner"])
        .withColumnRenamed("target", "protected")
    )


def domain_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate single-edit variants of protected domains for defensive registration, flagging those that resolve."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name", "status_code"]
    )
    portfolio = spark.read.schema(schemas.BRAND_PORTFOLIO).parquet(
        f"{data_dir}/brand_portfolio.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )

    label = col("label")
    position = col("place")
    edited_label = col("changed")
    positions = (
        get_registered_names(portfolio, "domain_name", suffix_rules)
        .select(col("registered_domain").alias("protected"), "label", "suffix")
        .distinct()
        .repartition(get_task_count(spark), "protected")
        .withColumn("place", explode(sequence(lit(1), length(label))))
        .withColumn("original", substring(label, position, 1))
    )
    substitutes = char_pairs.where(col("kind").isin("confusable", "keyboard"))
    substitutions = (
        skew_join(
            positions,
            substitutes,
            ["original"],
            salt_by="protected",
            table_size=measure_size(substitutes),
        )
        .withColumn("changed", overlay(label, lower("substitute"), position, 1))
        .select("protected", "label", "suffix", "kind", "changed")
    )
    omissions_and_swaps = positions.withColumns(
        {
            "omission": overlay(label, lit(""), position, 1),
            "swap": swap_adjacent_chars(label, position),
        }
    ).unpivot(["protected", "label", "suffix"], ["omission", "swap"], "kind", "changed")
    kinds = array_compact(
        array(*(when(bool_or(col("kind") == kind), kind) for kind in CHANGE_KINDS))
    )
    variants = (
        substitutions.unionByName(omissions_and_swaps)
        .where((edited_label != "") & (edited_label != label))
        .groupBy("protected", concat_ws(".", edited_label, "suffix").alias("candidate"))
        .agg(kinds.alias("kinds"))
    )

    resolving_domains = (
        get_registered_names(
            records.where(col("status_code") == RCODE_NOERROR),
            "query_name",
            suffix_rules,
        )
        .select(col("registered_domain").alias("candidate"))
        .distinct()
        .withColumn("in_use", lit(True))
    )
    return (
        variants.join(resolving_domains.hint("merge"), "candidate", "left")
        .fillna(False, ["in_use"])
        .select("protected", "candidate", "kinds", "in_use")
    )


def typo_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queried labels into families connected by single edits. No watch-list is required.

    An edit inserts, deletes or substitutes one character, or swaps two adjacent ones. Labels that differ only at the
    same position form a clique. Each clique is stored as a star and its edges are only counted, so the row count is
    linear in the clique size, which is bounded by the alphabet. Labels with no edges are excluded.
    """
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    labels = (
        get_registered_names(records, "query_name", suffix_rules)
        .groupBy("label")
        .agg(count_distinct("suffix").alias("registrations"))
        .checkpoint()
    )
    a = col("a")
    b = col("b")
    position = col("place")
    deletion_variant = overlay(a, lit(""), position, 1)
    positions = (
        labels.select(col("label").alias("a"))
        .repartition(get_task_count(spark), "a")
        .withColumn("place", explode(sequence(lit(1), length(a))))
    )
    clique_window = Window.partitionBy("place", "shortened")
    substitutions = (
        positions.withColumn("shortened", deletion_variant)
        .select(
            a,
            F.min(a).over(clique_window).alias("b"),
            (count("*").over(clique_window) - 1).alias("a_links"),
        )
        .where(col("a_links") > 0)
        .withColumn("b_links", lit(0))
    )
    omissions_and_swaps = (
        positions.select(
            a,
            explode(array(deletion_variant, swap_adjacent_chars(a, position))).alias(
                "b"
            ),
        )
        # Swap edges are generated in both directions, so deduplicate by keeping only a < b.
        .where((length(b) < length(a)) | (a < b))
        .join(labels.select(col("label").alias("b")).hint("merge"), "b", "left_semi")
        .distinct()
        .withColumns({"a_links": lit(1), "b_links": lit(1)})
    )
    edges = substitutions.unionByName(omissions_and_swaps).checkpoint()

    degrees = (
        edges.select("a", "a_links")
        .union(edges.select("b", "b_links"))
        .groupBy(a.alias("label"))
        .agg(F.sum("a_links").alias("neighbours"))
    )
    members = (
        connected_components(edges.select("a", "b"))
        .withColumnRenamed("node", "label")
        .checkpoint()
    )
    families = members.groupBy("component").agg(
        F.min("label").alias("family"), count("*").alias("family_size")
    )
    return (
        skew_join(
            members,
            families,
            ["component"],
            salt_by="label",
            table_rows=members.count(),
        )
        .join(degrees.hint("merge"), "label")
        .join(labels.hint("merge"), "label")
        .select("label", "family", "family_size", "neighbours", "registrations")
    )


# Combosquatting and trigram similarity


def portfolio_combo_squats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queried names under other domains with a protected label next to a keyword, in a subdomain or as a token.

    Names are exploded into substrings, only at the lengths found among protected labels, and joined to those labels.
    """
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
    )
    portfolio = spark.read.schema(schemas.BRAND_PORTFOLIO).parquet(
        f"{data_dir}/brand_portfolio.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )

    keywords = (
        config_lists.where(col("list_name") == "keywords").select("entry").dropna()
    )
    if fits_broadcast(spark, measure_size(keywords)):
        keywords = broadcast(keywords)

    brand, label = col("brand"), col("label")
    brand_prefix = substring(brand.cast("binary"), 1, MAX_LABEL_LENGTH)
    protected = (
        get_registered_names(portfolio, "domain_name", suffix_rules)
        .select(col("registered_domain").alias("protected"), label.alias("brand"))
        .distinct()
        .withColumn("key", xxhash64(brand_prefix))
        .checkpoint()
    )
    lengths, *size = protected.agg(
        collect_set(length(brand_prefix)), *build_size_aggregates(protected)
    ).first()

    suspects = get_registered_names(records, "query_name", suffix_rules).repartition(
        get_task_count(spark), "label", "domain"
    )
    substrings = with_substring_keys(
        suspects, concat_ws(".", "subdomain", label), lengths or [MAX_LABEL_LENGTH]
    )
    return (
        skew_join(
            substrings, protected, ["key"], salt_by="domain", table_size=Size(*size)
        )
        .where(col("registered_domain") != col("protected"))
        .select(
            "protected",
            col("domain").alias("suspect"),
            has_adjacent_keyword(label, brand, keywords).alias("with_keyword"),
            col("subdomain").contains(brand).alias("in_subdomain"),
            has_token(label, brand).alias("as_token"),
        )
        .where(col("with_keyword") | col("in_subdomain") | col("as_token"))
        .distinct()
    )


def _trigrams(label: str) -> Column:
    """Return the distinct character trigrams of a label, which must be at least three characters long."""
    starts = sequence(lit(1), length(label) - 2)
    return array_distinct(transform(starts, lambda start: substring(label, start, 3)))


def approx_similar_portfolio_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queried labels with a trigram Jaccard similarity of at least 60% to a different, protected label.

    With trigrams sorted by ascending frequency, the first two shared by a similar pair fall in a short prefix of both
    lists. Pairs of each label's rarest trigrams therefore serve as join keys. Common endings rarely become keys, and
    there are no false negatives (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    """
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
    )
    portfolio = spark.read.schema(schemas.BRAND_PORTFOLIO).parquet(
        f"{data_dir}/brand_portfolio.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    is_protected = col("is_protected")
    names = portfolio.select("domain_name", lit(True).alias("is_protected")).union(
        records.select("query_name", lit(False))
    )
    trigrams = (
        get_registered_names(names, "domain_name", suffix_rules, "is_protected")
        .select("label", "is_protected")
        .distinct()
        .checkpoint()
        .where(length("label") >= 3)
        .repartition(get_task_count(spark), "label")
        .withColumn("trigram", explode(_trigrams("label")))
    )
    frequencies = (
        trigrams.where(is_protected)
        .groupBy("trigram")
        .agg(count("*").alias("uses"))
        .checkpoint()
    )

    # A similar label lacks at most max_missing trigrams, so it shares at least two of the first max_missing + 2.
    numerator, denominator = MIN_TRIGRAM_SIMILARITY.as_integer_ratio()
    max_missing = (
        F.size("rarest_first") * (denominator - numerator) / denominator
    ).cast("int")
    prefix = F.filter(
        F.slice("rarest_first", 1, max_missing + 2),
        lambda entry: entry["uses"].isNotNull(),
    )
    allows_single_match = col("size") * numerator <= denominator
    sorted_trigrams = (
        skew_join(
            trigrams,
            frequencies,
            ["trigram"],
            "left",
            salt_by="label",
            table_size=measure_size(frequencies),
        )
        .groupBy("label", "is_protected")
        .agg(sort_array(collect_list(struct("uses", "trigram"))).alias("rarest_first"))
        .withColumns({"size": F.size("rarest_first"), "front": prefix["trigram"]})
    )
    join_keys = (
        sorted_trigrams.withColumn("one", explode_outer("front"))
        .withColumn("other", explode_outer("front"))
        .where(
            (col("one") < col("other"))
            | ((col("one") == col("other")) & allows_single_match)
        )
        .select("label", "size", xxhash64("one", "other").alias("key"), "is_protected")
    )
    protected = (
        join_keys.where(is_protected)
        .drop("is_protected")
        .toDF("protected_label", "protected_size", "key")
    )
    protected = protected.checkpoint()
    suspects = (
        join_keys.where(~is_protected)
        .drop("is_protected")
        .toDF("suspect_label", "suspect_size", "key")
    )

    sizes = col("protected_size"), col("suspect_size")
    intersection_size = F.size(
        array_intersect(_trigrams("protected_label"), _trigrams("suspect_label"))
    )
    overlap = col("shared")
    total_size = sizes[0] + sizes[1]
    return (
        skew_join(
            suspects,
            protected,
            ["key"],
            salt_by="suspect_label",
            table_size=measure_size(protected),
        )
        .where(col("protected_label") != col("suspect_label"))
        .where(least(*sizes) * denominator >= greatest(*sizes) * numerator)
        .drop("key")
        .distinct()
        # Wrap the intersection in a generator so it runs once per distinct pair and is not pushed down into the join.
        .withColumn("shared", explode(array(intersection_size)))
        .where(overlap * (denominator + numerator) >= total_size * numerator)
        .select(
            "protected_label",
            "suspect_label",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


# Portfolio health checks


def portfolio_weak_spots(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Return each owner's domains with ``warnings`` for expiry and email spoofing risks.

    Missing data never triggers a warning. For example, mail warnings require an observed MX query for the domain.
    """
    ensure_checkpoint_dir(spark)
    portfolio = spark.read.schema(schemas.BRAND_PORTFOLIO).parquet(
        f"{data_dir}/brand_portfolio.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", MAIL_COLUMNS)
    lookups = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{data_dir}/whois_lookups.parquet"
    )
    tls_probes = spark.read.schema(schemas.TLS_PROBES).parquet(
        f"{data_dir}/tls_probes.parquet"
    )

    owned, size = checkpointed(
        get_registered_names(portfolio, "domain_name", suffix_rules, "owner_id")
        .select("owner_id", col("registered_domain").alias("domain"))
        .distinct()
    )
    # Pre-filter the logs, which are far larger than the portfolio. Include "_dmarc" names, which hold DMARC policies.
    name_variants = explode(array("domain", concat(lit("_dmarc."), "domain")))
    owned_filter = KeyFilter(owned.select(name_variants), size * 2)
    records = owned_filter.sieve(records, canonical("query_name"))
    lookups, tls_probes = (
        owned_filter.sieve(log, canonical("domain_name"))
        for log in (lookups, tls_probes)
    )

    warnings = array(
        when(col("registration_days_left") < RENEWAL_DAYS, "registration_expiring"),
        when(col("certificate_days_left") < RENEWAL_DAYS, "certificate_expiring"),
        when(~col("has_spf"), "no_spf"),
        when(~col("has_dmarc"), "no_dmarc"),
    )
    domain_health = (
        owned.select("domain")
        .distinct()
        .join(get_latest_registrations(lookups, now).hint("merge"), "domain", "left")
        .join(get_latest_certificates(tls_probes).hint("merge"), "domain", "left")
        .join(summarize_mail_policies(records).hint("merge"), "domain", "left")
        .withColumn(
            "registration_days_left", full_days_between(lit(now), "expiration_date")
        )
        .withColumn(
            "certificate_days_left",
            full_days_between(lit(now), parse_certificate_time(col("not_after"))),
        )
        .withColumn("warnings", array_compact(warnings))
        .select("domain", "registration_days_left", "certificate_days_left", "warnings")
    )
    return skew_join(
        owned, domain_health, ["domain"], salt_by="owner_id", table_size=size.wider(6)
    )
