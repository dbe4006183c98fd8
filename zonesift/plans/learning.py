"""Jobs that fit models to the data instead of applying fixed rules."""

from datetime import datetime, timezone

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    lit,
    ln,
    log10,
    log1p,
    log2,
    lower,
    min_by,
    octet_length,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    substring_index,
    trim,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from zonesift.functions.expressions import canonical, utc_date
from zonesift.operators.components import connected_components
from zonesift.operators.names import NAME_COLUMNS, explode_names, get_registered_names
from zonesift.operators.sizes import checkpointed
from zonesift.operators.skew import skew_join, get_task_count
from zonesift.plans.audits import extract_url_host
from zonesift.plans.detection import (
    NAME_POINTS,
    PAIR_POINTS,
    RuleTables,
    scored_pairs,
    with_suspect_scores,
)
from zonesift.plans.infrastructure import HOSTING_COLUMNS, get_routed_addresses
from zonesift.plans.reports import (
    ANALYSIS_TIME,
    Evidence,
    get_latest_certificates,
    get_latest_registrations,
    get_latest_responses,
    get_latest_verdicts,
)
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_measurements

RULES = (*NAME_POINTS, *PAIR_POINTS)
# L2 regularisation strength for the rule weights: loss = mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.005
WEIGHT_SCHEMA = "feature string, odds_ratio double, example_count bigint"

TRAINING_CUTOFF = datetime(2025, 1, 3, tzinfo=timezone.utc)
NUM_HASHED_FEATURES = 4096
# Page title keywords that indicate a credential prompt.
TITLE_LURES = ("sign in", "log in", "login", "account", "verify", "confirm", "password")

# The bigram model encodes characters as code points; these sentinels mark the start and end of each label.
START_MARK, END_MARK = -1, -2

# A trait pair links the domains that share it only if their count is at least MIN_LIFT times the count expected under
# independence, and at least MIN_DEVIATIONS standard deviations above it.
MIN_LIFT = 2
MIN_DEVIATIONS = 4


# Rule weights


def _fit_logistic_regression(
    features: np.ndarray, positive_weights: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise the weighted, L2-regularised log loss. The last feature is the intercept, which is not regularised."""
    penalties = np.append(np.full(features.shape[1] - 1, L2_PENALTY), 0)

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            sample_weights @ np.logaddexp(0, logits)
            - positive_weights @ logits
            + penalties @ coefs**2
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = (
            features.T @ (sample_weights * probs - positive_weights)
            + 2 * penalties * coefs
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(2 * penalties)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefs - step) > compute_loss(coefs) + 1e-14:
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-12:
            break
    return coefs


def fit_rule_weights(verdicts: DataFrame, tables: RuleTables) -> DataFrame:
    """Fit a logistic regression and return the odds ratio of each rule and of the intercept.

    The result is empty unless both classes are present. The seven rule flags have 128 combinations, so Spark aggregates
    any number of domains to at most 128 rows, on which the fit is exact.
    """
    grouped_rows = (
        with_suspect_scores(verdicts, scored_pairs(verdicts, tables), tables)
        .groupBy(*RULES)
        .agg(count_if("is_phishing"), count("*"))
        .collect()
    )
    contingency_table = np.array(grouped_rows, dtype=float).reshape(-1, len(RULES) + 2)
    features = np.column_stack(
        [contingency_table[:, :-2], np.ones(len(contingency_table))]
    )
    phishing_counts = contingency_table[:, -2]
    totals = contingency_table[:, -1]

    rows = []
    if 0 < phishing_counts.sum() < totals.sum():
        coefs = _fit_logistic_regression(
            features, phishing_counts / totals.sum(), totals / totals.sum()
        )
        rows = list(
            zip(
                [*RULES, "intercept"],
                np.exp(coefs).tolist(),
                (totals @ features).astype(int).tolist(),
            )
        )
    return verdicts.sparkSession.createDataFrame(rows, WEIGHT_SCHEMA)


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's phishing odds ratio, for comparison with its manually assigned points."""
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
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
    return fit_rule_weights(
        get_latest_verdicts(verdicts),
        RuleTables(config_lists, char_pairs, suffix_rules),
    )


# Phishing classifier


def build_name_features(
    names: DataFrame, evidence: Evidence, tables: RuleTables, now: datetime
) -> DataFrame:
    """Add a ``features`` vector of lexical, DNS, registration and web features to distinct, canonical ``names``.

    No feature is fitted or derived from verdicts, so training and inference compute them identically.
    """
    ensure_checkpoint_dir(names.sparkSession)
    ttl = when(
        col("ip4_address").isNotNull() & (col("response_ttl") >= 0), col("response_ttl")
    )
    dns_stats = evidence.dns_records.groupBy(
        canonical("query_name").alias("domain")
    ).agg(
        F.min(ttl).alias("shortest_ttl"),
        F.min("asn").alias("network"),
        F.max("asn").alias("last_network"),
        (count("mx_address") > 0).alias("takes_mail"),
    )
    enriched = (
        with_suspect_scores(names, scored_pairs(names, tables), tables)
        .checkpoint()
        .join(dns_stats.hint("merge"), "domain", "left")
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
    )

    # Numeric features are scaled to roughly unit magnitude; nulls are imputed with zero.
    domain = col("domain")
    length = F.length("domain")
    age_days = col("age_days")
    numeric = {
        **{
            flag: col(flag)
            for flag in (*RULES, "takes_mail", "is_newly_registered", "has_ssl")
        },
        "best_pair_score": col("best_pair_score") / 8,
        "name_length": ln(length),
        "digits": log1p(regexp_count(domain, lit("[0-9]"))),
        "hyphens": log1p(regexp_count(domain, lit("-"))),
        "vowel_share": 4 * regexp_count(domain, lit("[aeiouy]")) / length,
        "internationalised": domain.contains("xn--") | (octet_length(domain) > length),
        "resolves": col("shortest_ttl").isNotNull(),
        "shortest_ttl": log10(col("shortest_ttl") + 1.0) - 3,
        "several_networks": col("network") != col("last_network"),
        "registration_known": age_days.isNotNull(),
        "age": log10(when(age_days < 0, 0).otherwise(age_days) + 1) - 2,
        "serves_page": col("protocol").isNotNull(),
        "redirects_away": ~extract_url_host(col("final_url")).endswith(domain),
        "luring_title": lower("title").rlike("|".join(TITLE_LURES)),
    }
    categorical = {
        "ending": substring_index(domain, ".", -1),
        "network": col("network"),
        "registrar": trim(lower("registrar")),
        "name_service": lower(substring_index(get("name_servers", 0), ".", -2)),
        "issuer": col("issuer_name"),
    }
    inputs = {
        name: zeroifnull(expr.cast("double")) for name, expr in numeric.items()
    } | categorical
    raw_features = enriched.select(
        *names.columns, *(expr.alias(name) for name, expr in inputs.items())
    )
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(raw_features).select(*names.columns, "features")


def train_and_evaluate(
    verdicts: DataFrame,
    evidence: Evidence,
    tables: RuleTables,
    model_dir: str,
    cutoff: datetime,
    now: datetime,
) -> DataFrame:
    """Train on verdicts before ``cutoff``, save the model, and score the held-out domains with the reloaded model.

    The held-out ROC AUC is written to ``quality``. If the training set lacks either class, no model is saved and
    every probability falls back to the smoothed phishing rate of the training set.
    """
    is_training = col("decided_at") < lit(cutoff)
    is_phishing = col("is_phishing")
    names, size = checkpointed(verdicts)
    metrics = names.agg(
        count_if(is_training).alias("training_names"),
        count_if(is_training & is_phishing).alias("training_phishing"),
        count_if(~is_training).alias("held_out_names"),
        count_if(~is_training & is_phishing).alias("held_out_phishing"),
    )
    counts = metrics.first()

    evidence = evidence.about(names, size)
    examples = (
        build_name_features(names, evidence, tables, now)
        .withColumn("label", is_phishing.cast("double"))
        .checkpoint()
    )
    training = examples.where(is_training)
    held_out = examples.where(~is_training)
    if 0 < counts.training_phishing < counts.training_names:
        estimator = LogisticRegression(
            regParam=0.005, standardization=False, maxIter=30, tol=1e-3
        )
        estimator.fit(training).save(f"{model_dir}/model")
        model = LogisticRegressionModel.load(f"{model_dir}/model")
        scored = model.transform(held_out).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = held_out.withColumn(
            "probability",
            lit((counts.training_phishing + 1) / (counts.training_names + 2)),
        )

    if 0 < counts.held_out_phishing < counts.held_out_names:
        area_under_roc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(scored)
        metrics = metrics.withColumn("area_under_roc", lit(area_under_roc))
    metrics.write.json(f"{model_dir}/quality")
    return scored.select("domain", "is_phishing", "probability")


def phishing_classifier(
    spark: SparkSession, data_dir: str, *, now: datetime = ANALYSIS_TIME
) -> DataFrame:
    """Train and save a model on verdicts before the cutoff, and return each held-out domain's phishing probability."""
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )
    columns = ["query_name", "response_ttl", "ip4_address", "asn", "mx_address"]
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

    return train_and_evaluate(
        get_latest_verdicts(verdicts),
        Evidence(records, lookups, tls_probes, http_probes),
        RuleTables(config_lists, char_pairs, suffix_rules),
        make_scratch_path(spark, "classifier"),
        TRAINING_CUTOFF,
        now,
    )


# Algorithmically generated domain (DGA) detection


def _extract_char_transitions(labels: DataFrame) -> DataFrame:
    """Explode each ``label`` into (``previous``, ``following``) character bigrams, with start and end sentinels."""
    label, pos = col("label"), col("place")
    prev_char = when(pos == 0, START_MARK).otherwise(F.ascii(substring(label, pos, 1)))
    next_char = when(pos == F.length(label), END_MARK).otherwise(
        F.ascii(substring(label, pos + 1, 1))
    )
    positions = labels.select(
        label, explode(sequence(lit(0), F.length(label))).alias("place")
    )
    return positions.select(
        label, prev_char.alias("previous"), next_char.alias("following")
    )


def fit_char_bigram_model(labels: DataFrame) -> DataFrame:
    """Count the occurrences (``times``) of each character bigram in a table of distinct ``label`` values."""
    return (
        _extract_char_transitions(labels)
        .groupBy("previous", "following")
        .agg(count("*").alias("times"))
    )


def compute_surprisal(labels: DataFrame, model: DataFrame) -> DataFrame:
    """Return the mean surprisal per bigram (``surprise_bits``) of each distinct ``label``, with add-one smoothing."""
    bigram_count, vocab_size = model.agg(
        count("*"), count_distinct("following")
    ).first()
    totals = model.groupBy("previous").agg(F.sum("times").alias("total"))
    bigrams = _extract_char_transitions(
        labels.repartition(get_task_count(labels.sparkSession), "label")
    )
    bigrams = skew_join(
        bigrams,
        model,
        ["previous", "following"],
        "left",
        salt_by="label",
        table_rows=bigram_count,
    )
    bigrams = skew_join(
        bigrams, totals, ["previous"], "left", salt_by="label", table_rows=bigram_count
    )
    probability = (zeroifnull("times") + 1) / (zeroifnull("total") + max(vocab_size, 1))
    return bigrams.groupBy("label").agg(avg(-log2(probability)).alias("surprise_bits"))


def random_name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a character bigram model of registered labels, and return each label's surprisal under it."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name"]
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    model_path = make_scratch_path(spark, "spelling-model")

    labels = (
        get_registered_names(records, "query_name", suffix_rules)
        .select("label")
        .distinct()
        .checkpoint()
    )
    model = fit_char_bigram_model(labels)
    model.write.parquet(model_path)
    return compute_surprisal(
        labels, spark.read.schema(model.schema).parquet(model_path)
    )


# Campaign discovery


def _build_trait(kind: str, value: Column) -> Column:
    """Build a trait struct of ``kind`` and a fixed-size hash ``id``, or null if ``value`` is null."""
    return when(
        value.isNotNull(),
        struct(lit(kind).alias("kind"), xxhash64(lit(kind), value).alias("id")),
    )


def _find_campaign_links(
    suspects: DataFrame, suspect_count: int, evidence: Evidence
) -> DataFrame:
    """Return the significant trait pairs (``one``, ``other``) that each ``domain`` shares with another domain."""
    enriched = (
        suspects.join(
            get_latest_registrations(evidence.whois_lookups, ANALYSIS_TIME).hint(
                "merge"
            ),
            "domain",
            "left",
        )
        .join(
            get_latest_certificates(evidence.tls_probes).hint("merge"), "domain", "left"
        )
        .join(
            get_latest_responses(evidence.http_probes).hint("merge"), "domain", "left"
        )
    )
    creation_date = utc_date(unix_millis("created_at")).cast("string")
    title = trim(lower("title"))
    base_traits = array(
        _build_trait("spelling", col("best_target")),
        _build_trait(
            "registration", concat(trim(lower("registrar")), lit(" on "), creation_date)
        ),
        _build_trait("certificate", col("serial_number")),
        _build_trait("title", when((col("status_code") == 200) & (title != ""), title)),
    )
    base_profiles, size = checkpointed(
        enriched.select("domain", array_compact(base_traits).alias("traits"))
    )

    # Each domain gets one profile per IP address, plus one with only its base traits to cover unresolved domains.
    addresses = get_routed_addresses(evidence.dns_records).checkpoint()
    address_counts = addresses.groupBy("domain").count()
    hosted = skew_join(
        addresses,
        base_profiles,
        ["domain"],
        salt_by="ip",
        table_size=size,
        key_counts=address_counts,
    )
    hosted = hosted.select(
        "domain",
        array_append("traits", _build_trait("hosting", col("ip"))).alias("traits"),
    )
    profiles = base_profiles.withColumn("is_hosted", lit(False)).union(
        hosted.select("*", lit(True)).checkpoint()
    )

    # To avoid double counting, a per-IP profile contributes only its hosting trait and the pairs that include it.
    exploded = profiles.withColumn("one", explode("traits"))
    is_counted = ~col("is_hosted") | (col("one.kind") == "hosting")
    support, support_size = checkpointed(
        exploded.where(is_counted).groupBy("one.id").count().where(col("count") > 1)
    )
    trait_pairs = (
        exploded.withColumn("other", explode("traits"))
        .where(
            (col("one.kind") < col("other.kind"))
            & (is_counted | (col("other.kind") == "hosting"))
        )
        .select(
            "domain",
            col("one.id").alias("one"),
            col("other.id").alias("other"),
            concat_ws("+", "one.kind", "other.kind").alias("kinds"),
        )
    )
    pair_counts = (
        trait_pairs.groupBy("one", "other").count().where(col("count") > 1).checkpoint()
    )
    pair_counts = skew_join(
        pair_counts,
        support.toDF("one", "with_one"),
        ["one"],
        salt_by="other",
        table_size=support_size,
    )
    pair_counts = skew_join(
        pair_counts,
        support.toDF("other", "with_other"),
        ["other"],
        salt_by="one",
        table_size=support_size,
    )
    expected_count = col("with_one") / max(suspect_count, 1) * col("with_other")
    min_count = greatest(
        MIN_LIFT * expected_count,
        expected_count + MIN_DEVIATIONS * sqrt(expected_count),
    )
    keys = ["one", "other"]
    significant, size = checkpointed(
        pair_counts.where(col("count") >= min_count).select(*keys, "count")
    )
    return skew_join(
        trait_pairs,
        significant[keys],
        keys,
        "left_semi",
        salt_by="domain",
        table_size=size,
        key_counts=significant,
    )


def discover_campaigns(suspects: DataFrame, evidence: Evidence) -> DataFrame:
    """Assign each distinct ``domain``, with its ``best_target`` and ``best_score``, to a ``campaign``.

    A single shared trait is weak evidence, since many domains share a brand or a cheap host. Domains are linked when
    they share two traits of different kinds that are unlikely to co-occur by chance. A campaign is a connected
    component of these links, named after its lexicographically smallest domain. ``linked_by`` lists the kinds of
    traits that link a domain to others; an unlinked domain forms a singleton campaign.
    """
    suspects, size = checkpointed(suspects)
    links = _find_campaign_links(
        suspects, size.rows, evidence.about(suspects, size)
    ).checkpoint()

    # Use a bipartite graph of domains and trait pairs, so a widely shared pair needs only one edge per domain.
    domain_node = concat(lit("name "), "domain")
    edges = links.select(
        format_string("link %d %d", "one", "other").alias("a"), domain_node.alias("b")
    )
    link_kinds = links.groupBy("domain").agg(
        sort_array(collect_set("kinds")).alias("linked_by")
    )
    members = (
        suspects.join(link_kinds.hint("merge"), "domain", "left")
        .withColumn("node", domain_node)
        .join(connected_components(edges).hint("merge"), "node", "left")
        .withColumns(
            {
                "component": coalesce("component", "node"),
                "linked_by": coalesce("linked_by", array()),
            }
        )
        .checkpoint()
    )
    is_linked = F.size("linked_by") > 0
    linked = members.where(is_linked)
    campaigns, size = checkpointed(
        linked.groupBy("component").agg(
            F.min("domain").alias("campaign"), count("*").alias("campaign_size")
        )
    )
    counts = campaigns.select("component", col("campaign_size").alias("count"))
    clustered = skew_join(
        linked,
        campaigns,
        ["component"],
        salt_by="domain",
        table_size=size,
        key_counts=counts,
    )
    singletons = members.where(~is_linked).withColumns(
        {"campaign": col("domain"), "campaign_size": lit(1).cast("long")}
    )
    assignments = clustered.unionByName(singletons)
    return assignments.select(
        "domain", "campaign", "campaign_size", "best_target", "best_score", "linked_by"
    )


def campaign_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all suspicious domains into campaigns by spelling, registration, hosting, certificate and page title."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", [*NAME_COLUMNS, *HOSTING_COLUMNS]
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
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    names = (
        explode_names(records, strip_dots=())
        .select(canonical("domain").alias("domain"))
        .distinct()
    )
    ensure_checkpoint_dir(spark)
    names = names.dropna().checkpoint()
    tables = RuleTables(config_lists, char_pairs, suffix_rules)
    best_target = min_by("target", struct(-col("similarity_score"), "target")).alias(
        "best_target"
    )
    suspects = (
        with_suspect_scores(names, scored_pairs(names, tables), tables, best_target)
        .where(col("is_suspicious"))
        .select("domain", "best_target", col("best_pair_score").alias("best_score"))
    )
    return discover_campaigns(
        suspects, Evidence(records, lookups, tls_probes, http_probes)
    )
