"""Seven rules that detect lookalikes of watchlist domains in DNS measurements, and the resulting risk scores.

Five rules compare a suspect with a target. To avoid a cross join, each derives blocking keys that any matching pair
must share, joins on the key, and filters the candidate pairs. The other two rules evaluate a single domain.
"""

from collections.abc import Mapping
from enum import Enum
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    arrow_udf,
    bool_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from zonesift.functions.expressions import (
    has_adjacent_keyword,
    canonical,
    has_token,
    char_bitmask,
    min_missing_chars,
)
from zonesift.operators.names import NAME_COLUMNS, explode_names, with_suffix_parts
from zonesift.operators.sizes import (
    Size,
    checkpointed,
    build_size_aggregates,
    measure_size,
)
from zonesift.operators.skew import fits_broadcast, skew_join, get_task_count
from zonesift.operators.text_keys import (
    BUDGET_COLUMNS,
    MAX_LENGTH_DIFFERENCE,
    with_substring_keys,
    with_typo_keys,
    with_typo_verdict,
)
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir
from zonesift.sources.measurements import read_measurements

# Points per rule, in output order, followed by the score and length thresholds.
PAIR_POINTS = {
    "char_substitution": 4,
    "typosquatting": 3,
    "combo_squatting": 3,
    "subdomain_impersonation": 4,
    "brand_impersonation": 3,
}
NAME_POINTS = {"suspicious_length": 1, "suspicious_tld": 2}
SUSPICIOUS_SCORE = 3
HIGH_RISK_SCORE = 8
MAX_NORMAL_NAME_LENGTH = 30

# Rule thresholds: the maximum label length difference for a character substitution, the fraction of matching positions
# above which a confusable pair also applies in reverse, and the minimum similarity between a token and a brand.
MAX_SUBSTITUTION_LENGTH_DIFFERENCE = 10
CHAR_MATCH_THRESHOLD = 0.6
MIN_BRAND_SIMILARITY = 0.7

PAIR_SCHEMA = (
    "target string, suspect string, patterns array<string>, similarity_score int"
)
PUNYCODE_PREFIX = "xn--"
CODE_POINT_BITS = 21
# No rule generates more join keys per domain than its byte length plus this value. Only typosquatting comes close.
EXTRA_KEYS_PER_NAME = 15
# Size bound for a keyed row: the maximum number of domain-length strings, and the remaining overhead in bytes.
TEXTS_PER_KEY, OTHER_BYTES_PER_KEY = 5, 128


class RuleTables(NamedTuple):
    """Manually maintained lookup tables used by the rules.

    ``config_lists`` holds the watchlist (``domains``), phishing keywords (``keywords``) and risky suffixes (``tlds``).
    """

    config_lists: DataFrame
    char_pairs: DataFrame
    suffix_rules: DataFrame


class Roles(Enum):
    """Which side of a comparison is treated as the suspect."""

    FOUND_AS_SUSPECT = "found_as_suspect"
    WATCH_AS_SUSPECT = "watch_as_suspect"

    @property
    def found(self) -> str:
        """Name of the column that holds the observed domain."""
        return "suspect" if self is Roles.FOUND_AS_SUSPECT else "target"

    @property
    def watched(self) -> str:
        """Name of the column that holds the watchlist domain."""
        return "target" if self is Roles.FOUND_AS_SUSPECT else "suspect"


# Domain extraction and parsing


def found_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domains observed as a query name, alias target, mail host or name server."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    return explode_names(records).distinct()


def extract_names_by_set(record_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct domain with the ``file_sets`` it appears in. The record sets may have different schemas."""
    per_set = [
        explode_names(records, lit(name).alias("file_set"))
        for name, records in record_sets.items()
    ]
    occurrences = reduce(DataFrame.unionByName, per_set).distinct()
    return occurrences.groupBy("domain").agg(
        sort_array(collect_list("file_set")).alias("file_sets")
    )


def split_label_parts(name: Column) -> tuple[Column, Column, Column]:
    """Split into subdomain, main label and base: ``www.shop.test`` gives ``www``, ``shop`` and ``shop.test``."""
    base = substring_index(name, ".", -2)
    return (
        F.left(name, F.length(name) - F.length(base) - 1),
        substring_index(base, ".", 1),
        base,
    )


def domain_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each observed domain by its last two labels into the lowercase parts that four of the rules use."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    subdomain, main_label, base = split_label_parts(lower("domain"))
    names = explode_names(records).distinct()
    return names.withColumns(
        {"subdomain": subdomain, "main_label": main_label, "base": base}
    )


def domain_suffix_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each observed domain using the public suffix rules."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return with_suffix_parts(explode_names(records).distinct(), "domain", suffix_rules)


def with_name_flags(
    names: DataFrame, config_lists: DataFrame, suffix_rules: DataFrame
) -> DataFrame:
    """Add flags for the two rules that depend only on ``domain``, and their total points as ``name_score``."""
    risky_suffixes = (
        config_lists.where(col("list_name") == "tlds").select("entry").dropna()
    )
    if fits_broadcast(names.sparkSession, measure_size(risky_suffixes.coalesce(1))):
        risky_suffixes = broadcast(risky_suffixes)
    flagged = with_suffix_parts(names, "domain", suffix_rules).select(
        *names.columns,
        (F.length("domain") > MAX_NORMAL_NAME_LENGTH).alias("suspicious_length"),
        concat(lit("."), "suffix").isin(risky_suffixes).alias("suspicious_tld"),
    )
    score = sum(
        when(col(rule), points).otherwise(0) for rule, points in NAME_POINTS.items()
    )
    return flagged.withColumn("name_score", score)


def name_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and score each observed domain for unusual length and a risky suffix."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return with_name_flags(
        explode_names(records).distinct(), config_lists, suffix_rules
    )


class Comparison:
    """The watchlist and a DataFrame of distinct ``domain`` values, prepared as ``targets`` and ``suspects``.

    Each side holds the domain in a column named after its role, plus the lowercase ``ROLE_name``, ``ROLE_subdomain``,
    ``ROLE_label`` and ``ROLE_base``. Empty domains never match and are filtered out.
    """

    def __init__(
        self,
        names: DataFrame,
        config_lists: DataFrame,
        roles: Roles = Roles.FOUND_AS_SUSPECT,
    ):
        spark = names.sparkSession
        self.roles = roles
        entry_bytes = octet_length(lower("entry"))
        # Measure the manually maintained table in a single partition to avoid an extra shuffle job.
        n_keys = entry_bytes.cast("long") + EXTRA_KEYS_PER_NAME
        bounds = (
            F.max(entry_bytes),
            F.sum(n_keys),
            F.sum(n_keys * (TEXTS_PER_KEY * entry_bytes + OTHER_BYTES_PER_KEY)),
        )
        stats = (
            config_lists.coalesce(1)
            .agg(*map(zeroifnull, bounds), *build_size_aggregates(config_lists))
            .first()
        )
        self.longest_entry = stats[0]
        self.watched_keys = Size(*stats[1:3])
        self.has_short_lists = fits_broadcast(spark, Size(*stats[3:]))
        self.keywords = (
            config_lists.where(col("list_name") == "keywords").select("entry").dropna()
        )
        if self.has_short_lists:
            self.keywords = broadcast(self.keywords)

        watched = config_lists.where(col("list_name") == "domains").select(
            col("entry").alias(roles.watched)
        )
        # Directly after a distinct, Spark would optimize the repartition away and coalesce the domains into a few
        # partitions, even though each is expensive to score. Exploding a single-element array prevents that.
        found = names.select(explode(array("domain")).alias(roles.found))
        sides = {
            roles.watched: watched,
            roles.found: found.repartition(get_task_count(spark), roles.found),
        }
        self.targets = self._with_parts(sides["target"], "target")
        self.suspects = self._with_parts(sides["suspect"], "suspect")

    @staticmethod
    def _with_parts(names: DataFrame, role: str) -> DataFrame:
        subdomain, label, base = split_label_parts(lower(role))
        parts = struct(
            lower(role).alias(f"{role}_name"),
            subdomain.alias(f"{role}_subdomain"),
            label.alias(f"{role}_label"),
            base.alias(f"{role}_base"),
        )
        # The generator blocks predicate pushdown on its output, so all rules reuse the same shuffle of the domains.
        return names.select(role, inline(array(parts))).where(col(f"{role}_name") != "")

    def candidates(
        self, target: DataFrame, suspect: DataFrame, fan_out: int = 1, salt_by: str = ""
    ) -> DataFrame:
        """Join both sides on ``key``. Each watchlist key may have been expanded into up to ``fan_out`` keys.

        If the resulting size bound is small enough, the watchlist is broadcast and the observed side is not shuffled.
        """
        watched, found = (
            (target, suspect)
            if self.roles is Roles.FOUND_AS_SUSPECT
            else (suspect, target)
        )
        size = self.watched_keys * fan_out
        return skew_join(
            found,
            watched,
            ["key"],
            salt_by=salt_by or self.roles.found,
            table_size=size,
        )


# Character substitution


def encode_positional_chars(text: Column) -> Column:
    """Encode each character as a long: code point in the low :data:`CODE_POINT_BITS` bits, position in the rest."""
    chars = array_remove(split(text, ""), "")
    return transform(
        chars,
        lambda char, index: shiftleft(index.cast("long") + 1, CODE_POINT_BITS)
        + F.ascii(char),
    )


def _max_common_chars() -> Column:
    """Return an upper bound on how many characters two strings share, based on their lengths and bitmasks."""
    return least(
        col("target_length") - min_missing_chars("target_letters", "suspect_letters"),
        col("suspect_length") - min_missing_chars("suspect_letters", "target_letters"),
    )


def find_char_substitutions(comparison: Comparison, char_pairs: DataFrame) -> DataFrame:
    """Find pairs where the suspect's main label has a character confusable with the target's at the same position.

    ``rn`` counts as a substitute for ``m``, and a confusable pair also applies in reverse when the labels mostly match.
    The join key is a character and its position, so a pair is returned once per substituted position.
    """
    spark = char_pairs.sparkSession
    watched = comparison.roles.watched
    found = comparison.roles.found
    original = F.ascii("original")
    substitute = F.ascii("substitute")
    confusables = char_pairs.where(
        (col("kind") == "confusable")
        & (F.length("original") == 1)
        & (F.length("substitute") == 1)
        & (original != substitute)
    )
    char_mappings = (
        confusables.select(original, substitute, lit("forward"))
        .union(confusables.select(substitute, original, lit("backward")))
        .union(
            spark.range(0, 1, numPartitions=1).select(
                lit(ord("m")), lit(ord("r")), lit("rn")
            )
        )
        .toDF("target_char", "suspect_char", "reading")
    )
    counts_by_char = char_mappings.coalesce(1).groupBy(f"{watched}_char").count()
    mapping_count, fan_out = counts_by_char.agg(F.sum("count"), F.max("count")).first()
    if fits_broadcast(spark, mapping_count):
        char_mappings = broadcast(char_mappings)

    keyed = {}
    for role, names in (
        ("target", comparison.targets),
        ("suspect", comparison.suspects),
    ):
        label = col(f"{role}_label")
        enriched = names.withColumns(
            {f"{role}_length": F.length(label), f"{role}_letters": char_bitmask(label)}
        )
        keyed[role] = enriched.withColumn(
            "key", explode_outer(encode_positional_chars(label))
        )
    # Always apply the character mappings to the watchlist side, regardless of its role.
    key = col("key")
    watched_char = col(f"{watched}_char")
    mapped = keyed[watched].join(
        char_mappings, key % 2**CODE_POINT_BITS == watched_char
    )
    keyed[watched] = mapped.withColumn("key", key - watched_char + col(f"{found}_char"))

    max_length = greatest("target_length", "suspect_length")
    equal_positions = F.size(
        array_intersect(
            *(encode_positional_chars(col(f"{role}_label")) for role in keyed)
        )
    )
    may_exceed_threshold = _max_common_chars() / max_length > CHAR_MATCH_THRESHOLD
    position = shiftright(key, CODE_POINT_BITS).cast("int")
    is_confusable = (
        when(col("reading") == "forward", True)
        .when(col("reading") == "rn", F.substring("suspect_label", position, 2) == "rn")
        .otherwise(
            may_exceed_threshold & (equal_positions / max_length > CHAR_MATCH_THRESHOLD)
        )
    )
    has_similar_length = (
        F.abs(col("target_length") - col("suspect_length"))
        <= MAX_SUBSTITUTION_LENGTH_DIFFERENCE
    )
    candidates = comparison.candidates(keyed["target"], keyed["suspect"], fan_out)
    return candidates.where(has_similar_length & is_confusable).select(
        "target", "suspect"
    )


def char_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed domains that replace a character of a watchlist domain with a confusable one."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    comparison = Comparison(explode_names(records).distinct(), config_lists)
    return find_char_substitutions(comparison, char_pairs).distinct()


# Typosquatting


def find_typosquats(comparison: Comparison, char_pairs: DataFrame) -> DataFrame:
    """Find pairs of different domains whose main labels differ by a typo, or that differ only in their TLD."""
    # The key count grows with label length, so drop labels that are too long to match any watchlist domain.
    max_length = comparison.longest_entry + MAX_LENGTH_DIFFERENCE
    targets = with_typo_keys(
        comparison.targets.where(F.length("target_label") <= max_length), "target"
    )
    suspects = with_typo_keys(
        comparison.suspects.where(F.length("suspect_label") <= max_length), "suspect"
    )
    positions_per_segment = (
        1 if comparison.roles is Roles.FOUND_AS_SUSPECT else max_length
    )
    candidates = comparison.candidates(
        targets, suspects.drop(*BUDGET_COLUMNS), positions_per_segment
    )

    target_stem, suspect_stem = (
        regexp_extract(name, r"(?s)^.*\.", 0)
        for name in ("target_name", "suspect_name")
    )
    only_tld_differs = (col("edit_distance") == 0) & (target_stem == suspect_stem)
    return (
        with_typo_verdict(candidates, char_pairs)
        .where(
            (col("target_name") != col("suspect_name"))
            & (col("is_typo") | only_tld_differs)
        )
        .select("target", "suspect", "edit_distance")
    )


def typosquatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed domains that differ from a watchlist domain by a typo or a TLD swap."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    return find_typosquats(
        Comparison(explode_names(records).distinct(), config_lists), char_pairs
    )


# Combosquatting and subdomain impersonation


def find_embedded_labels(comparison: Comparison) -> DataFrame:
    """Find pairs of different domains where the suspect contains the target's main label, with flags for two rules.

    ``combo_squatting``: the label appears next to a phishing keyword, in a subdomain, or under a different TLD.
    ``subdomain_impersonation``: it appears in a subdomain, as a separate token, or after a subdomain with a keyword.

    The join key is the label's first three bytes, or at most one byte for shorter labels. Pairs are not deduplicated.
    """
    brand = col("target_label")
    label = col("suspect_label")
    subdomain = col("suspect_subdomain")
    brand_prefix = F.substring(
        brand.cast("binary"), 1, when(octet_length(brand) >= 3, 3).otherwise(1)
    )
    candidates = comparison.candidates(
        comparison.targets.withColumn("key", xxhash64(brand_prefix)),
        with_substring_keys(
            comparison.suspects, concat_ws(".", subdomain, label), widths=(0, 1, 3)
        ),
    )
    subdomain_tokens = array_distinct(
        concat(*(split(subdomain, f"[{delimiter}]") for delimiter in "._-"))
    )
    substring_matches = candidates.where(
        col("suspect_name").contains(brand)
        & (col("target_name") != col("suspect_name"))
    ).withColumn("word", explode(subdomain_tokens))

    keywords = comparison.keywords
    brand_length = F.length(brand)
    keyword_length = F.length(label) - brand_length - 1
    keyword_follows = (
        label.startswith(brand)
        & F.substring(label, brand_length + 1, 1).isin("-", "_")
        & substr(label, brand_length + 2).isin(keywords)
    )
    keyword_precedes = (
        label.endswith(brand)
        & (keyword_length >= 0)
        & F.substring(label, keyword_length + 1, 1).isin("-", "_")
        & F.left(label, keyword_length).isin(keywords)
    )
    in_subdomain = (subdomain != "") & subdomain.contains(brand)
    has_keyword_subdomain = (
        (subdomain != "") & label.contains(brand) & col("word").isin(keywords)
    )
    is_tld_swap = (label == brand) & (col("suspect_base") != col("target_base"))
    is_combo = in_subdomain | has_adjacent_keyword(label, brand, keywords) | is_tld_swap
    impersonates = (
        in_subdomain
        | keyword_follows
        | keyword_precedes
        | has_token(label, brand)
        | has_keyword_subdomain
    )
    return substring_matches.select(
        "target",
        "suspect",
        is_combo.alias("combo_squatting"),
        impersonates.alias("subdomain_impersonation"),
    )


def combo_squatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed domains that use a watchlist label next to a keyword, in a subdomain or under a different TLD."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    pairs = find_embedded_labels(
        Comparison(explode_names(records).distinct(), config_lists)
    )
    return pairs.where(col("combo_squatting")).select("target", "suspect").distinct()


def subdomain_impersonation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed domains with a watchlist label in a subdomain, as a token or after a subdomain with a keyword."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    pairs = find_embedded_labels(
        Comparison(explode_names(records).distinct(), config_lists)
    )
    return (
        pairs.where(col("subdomain_impersonation"))
        .select("target", "suspect")
        .distinct()
    )


# Brand impersonation


def match_ratio(left: Column, right: Column) -> Column:
    """Compute the Ratcliff-Obershelp similarity of two non-empty strings, as in ``difflib``. It is not symmetric.

    Match the longest common substring, then recurse on both sides of it. The recursion is unrolled into a queue of
    pending substring pairs (``open``). Each match consumes a character of both strings, which bounds the iterations.
    """

    def find_longest_common_substring(a: Column, b: Column) -> Column:
        # One pass suffices: a common substring ending at a position is at most one longer than the best before it.
        def extend_match(best: Column, end: Column) -> Column:
            candidate = F.substring(a, end - F.length(best), F.length(best) + 1)
            return when(b.contains(candidate), candidate).otherwise(best)

        return aggregate(sequence(lit(1), F.length(a)), lit(""), extend_match)

    def match_next_pair(state: Column, _: Column) -> Column:
        pending = state["open"]
        a = get(pending, 0)["a"]
        b = get(pending, 0)["b"]

        def split_at(substring: Column) -> Column:
            pos_a = instr(a, substring)
            pos_b = instr(b, substring)
            length = F.length(substring)
            before = struct(
                F.left(a, pos_a - 1).alias("a"), F.left(b, pos_b - 1).alias("b")
            )
            after = struct(
                substr(a, pos_a + length).alias("a"),
                substr(b, pos_b + length).alias("b"),
            )
            sides = F.filter(
                array(before, after),
                lambda side: (length > 0) & (side["a"] != "") & (side["b"] != ""),
            )
            remaining = concat(F.slice(pending, 2, F.size(pending)), sides)
            return struct(
                (state["matched"] + length).alias("matched"), remaining.alias("open")
            )

        # Wrap the substring in a single-element array so it is evaluated once rather than at every reference.
        next_state = get(
            transform(array(find_longest_common_substring(a, b)), split_at), 0
        )
        return when(F.size(pending) == 0, state).otherwise(next_state)

    steps = sequence(lit(1), least(F.length(left), F.length(right)))
    initial = struct(
        lit(0).alias("matched"),
        array(struct(left.alias("a"), right.alias("b"))).alias("open"),
    )
    matched_chars = aggregate(steps, initial, match_next_pair)["matched"]
    return when(left == right, 1.0).otherwise(
        2 * matched_chars / (F.length(left) + F.length(right))
    )


def _with_bigram_keys(
    texts: DataFrame, role: str, found_length: Column, skip_count: Column
) -> DataFrame:
    """Build join keys from ``found_length`` and each bigram of ``ROLE_text``, skipping ``skip_count`` bigrams.

    Strings are padded at both ends. The padded bigrams are the most frequent, so they are skipped first.
    """
    text, padding = col(f"{role}_text"), lit("^")
    first_pos = when(skip_count > 1, 2).otherwise(1)
    return (
        texts.withColumns(
            {f"{role}_length": F.length(text), f"{role}_letters": char_bitmask(text)}
        )
        .withColumn(
            "start",
            explode(sequence(first_pos, first_pos + F.length(text) - skip_count)),
        )
        .withColumn(
            "key",
            xxhash64(
                found_length, F.substring(concat(padding, text, padding), "start", 2)
            ),
        )
        .select("key", text, f"{role}_length", f"{role}_letters")
    )


def find_similar_texts(
    comparison: Comparison, brands: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Find distinct ``(target_text, suspect_text)`` pairs whose ``ratio`` is at least :data:`MIN_BRAND_SIMILARITY`.

    Two strings of total length T with M matching characters have T - 2M unmatched ones to separate the matches, so they
    share at least 3M - T + 1 bigrams. Each watchlist string gets join keys for every length a similar string can have,
    skipping as many bigrams as this bound allows at that length.
    """
    percent = round(100 * MIN_BRAND_SIMILARITY)
    token = col("suspect_text")
    brand = col("target_text")
    watched = comparison.roles.watched
    found = comparison.roles.found
    max_length = comparison.longest_entry * (200 - percent) // percent
    texts = {"target": brands.select(brand), "suspect": pieces.select(token)}
    if comparison.has_short_lists:
        # Deduplicate the watchlist strings in a single partition to avoid a shuffle.
        texts[watched] = texts[watched].coalesce(1)
    for role, df in texts.items():
        texts[role] = df.where(
            F.length(f"{role}_text").between(1, max_length)
        ).distinct()

    length = F.length(f"{watched}_text")
    other_length = col("other_length")
    length_range = sequence(
        ceil(length * percent / (200 - percent)),
        floor(length * (200 - percent) / percent),
    )
    skip_count = (
        3 * ceil((length + other_length) * percent / 200) - length - other_length
    ).cast("int")
    exploded = texts[watched].withColumn(
        "other_length", explode(length_range.cast("array<int>"))
    )
    keyed = {
        watched: _with_bigram_keys(exploded, watched, other_length, skip_count),
        found: _with_bigram_keys(
            texts[found], found, F.length(f"{found}_text"), lit(0)
        ),
    }
    candidates = comparison.candidates(
        keyed["target"], keyed["suspect"], fan_out=max_length, salt_by=f"{found}_text"
    )

    total_length = col("target_length") + col("suspect_length")
    # Two cheap prefilters prune most candidates. The edit distance is a lower bound on the unmatched character count.
    has_enough_overlap = 2 * _max_common_chars() / total_length >= MIN_BRAND_SIMILARITY
    bounded_distance = call_function(
        "levenshtein", token, brand, (total_length * (100 - percent) / 100).cast("int")
    )
    return (
        candidates.where(has_enough_overlap & (bounded_distance >= 0))
        .select(brand, token)
        .distinct()
        # Use a generator so the ratio is evaluated once per distinct row and is not inlined into the filter.
        .withColumn("ratio", explode(array(match_ratio(token, brand))))
        .where(col("ratio") >= MIN_BRAND_SIMILARITY)
    )


def find_brand_impersonations(
    comparison: Comparison, suffix_rules: DataFrame
) -> DataFrame:
    """Find pairs where a suspect token is similar to the target's first label, with the ``best_ratio`` of any token.

    The tokens are the full subdomain and the hyphen-separated parts of the registered label. Domains registered under
    the brand's own label are excluded, regardless of suffix. Many domains share a token or a first label, so the
    strings are deduplicated before comparison and the few matches are joined back to their domains.
    """
    brands = comparison.targets.select(
        "target", lower(substring_index("target", ".", 1)).alias("target_text")
    )
    tokens = (
        with_suffix_parts(
            comparison.suspects.select("suspect"), "suspect", suffix_rules
        )
        .withColumn(
            "piece", explode(array_append(split("label", "-"), col("subdomain")))
        )
        .where(col("piece") != "")
        .select(
            "suspect",
            when(col("registered_domain") != "", col("label"))
            .otherwise("")
            .alias("own_label"),
            lower("piece").alias("suspect_text"),
        )
    )
    sides = {"target": brands, "suspect": tokens}
    watched = comparison.roles.watched
    found = comparison.roles.found
    similar_texts = find_similar_texts(comparison, brands, tokens)
    watchlist_matches = skew_join(
        similar_texts,
        sides[watched],
        [f"{watched}_text"],
        salt_by=f"{found}_text",
        table_size=comparison.watched_keys,
    )
    # A dedicated shuffle gives adaptive query execution (AQE) size statistics for the matches. It can then broadcast
    # them if they are small, or otherwise split a skewed join key across tasks.
    num_partitions = get_task_count(brands.sparkSession)
    return (
        sides[found]
        .join(
            watchlist_matches.repartition(
                num_partitions, "suspect_text", "target_text"
            ),
            f"{found}_text",
        )
        .where(col("own_label") != col("target_text"))
        .repartition(num_partitions, found)
        .groupBy("target", "suspect")
        .agg(F.max("ratio").alias("best_ratio"))
    )


def brand_impersonation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed domains containing a token similar to a watchlist brand, with the similarity ratio."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return find_brand_impersonations(
        Comparison(explode_names(records).distinct(), config_lists), suffix_rules
    )


# Scoring


def _match_narrow_rules(comparison: Comparison, tables: RuleTables) -> DataFrame:
    """Return pairs with flags for the three highly selective rules."""
    typos = find_typosquats(comparison, tables.char_pairs).select(
        "target", "suspect", lit(True).alias("typosquatting")
    )
    return typos.unionByName(find_embedded_labels(comparison), allowMissingColumns=True)


def _with_broad_rules_scored(
    narrow_matches: DataFrame, comparison: Comparison, tables: RuleTables
) -> DataFrame:
    """Add matches from the two broad rules, then aggregate ``patterns`` and ``similarity_score`` per pair."""
    substitutions = find_char_substitutions(comparison, tables.char_pairs).withColumn(
        "char_substitution", lit(True)
    )
    brand_matches = find_brand_impersonations(
        comparison, tables.suffix_rules
    ).withColumn("brand_impersonation", lit(True))
    flags = (
        narrow_matches.unionByName(substitutions, allowMissingColumns=True)
        .unionByName(brand_matches.drop("best_ratio"), allowMissingColumns=True)
        .groupBy("target", "suspect")
        .agg(*(bool_or(rule).alias(rule) for rule in PAIR_POINTS))
    )
    patterns = array_remove(
        array(*(when(col(rule), rule).otherwise("") for rule in PAIR_POINTS)), ""
    )
    score = sum(
        when(col(rule), points).otherwise(0) for rule, points in PAIR_POINTS.items()
    )
    scored = flags.select(
        "target", "suspect", patterns.alias("patterns"), score.alias("similarity_score")
    )
    return scored.where(col("similarity_score") > 0)


def scored_pairs(
    names: DataFrame, tables: RuleTables, roles: Roles = Roles.FOUND_AS_SUSPECT
) -> DataFrame:
    """Score the distinct ``names`` against the watchlist and return pairs matching any rule, in :data:`PAIR_SCHEMA`.

    Four rules produce their matches within the observed domain's partition, so only the few brand impersonation
    matches are shuffled, unless the watchlist is too large to broadcast.
    """
    comparison = Comparison(names, tables.config_lists, roles)
    return _with_broad_rules_scored(
        _match_narrow_rules(comparison, tables), comparison, tables
    )


def find_high_risk_pairs(
    names: DataFrame, tables: RuleTables, roles: Roles = Roles.FOUND_AS_SUSPECT
) -> DataFrame:
    """Return the :func:`scored_pairs` that score at least :data:`HIGH_RISK_SCORE`.

    The two broad rules are the most expensive but cannot reach that score on their own, so they are applied only to
    the few domains that match another rule.
    """
    ensure_checkpoint_dir(names.sparkSession)
    narrow_matches = (
        _match_narrow_rules(Comparison(names, tables.config_lists, roles), tables)
        .distinct()
        .checkpoint()
    )
    has_match = (
        col("typosquatting") | col("combo_squatting") | col("subdomain_impersonation")
    )
    candidates = (
        narrow_matches.where(has_match)
        .select(col(roles.found).alias("domain"))
        .distinct()
    )
    scored = _with_broad_rules_scored(
        narrow_matches, Comparison(candidates, tables.config_lists, roles), tables
    )
    return scored.where(col("similarity_score") >= HIGH_RISK_SCORE)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching pair of watchlist and observed domains, with the matched rules and total score."""
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", NAME_COLUMNS)
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return scored_pairs(
        explode_names(records).distinct(),
        RuleTables(config_lists, char_pairs, suffix_rules),
    )


def with_suspect_scores(
    suspects: DataFrame, pairs: DataFrame, tables: RuleTables, *extra_aggs: Column
) -> DataFrame:
    """Enrich each distinct ``domain`` with its own risk flags and aggregates of its scored ``pairs``.

    ``score`` is the domain's ``name_score`` plus the scores of all its pairs, and each of the seven rules gets a flag.
    ``extra_aggs`` are additional aggregates over a suspect's pairs, and are null if it has none.
    """
    metrics = {
        "pair_points": F.sum("similarity_score"),
        "best_pair_score": F.max("similarity_score"),
        "matched_targets": count("*"),
        "high_risk_targets": count_if(col("similarity_score") >= HIGH_RISK_SCORE),
    }
    totals = pairs.groupBy(col("suspect").alias("domain")).agg(
        *(expr.alias(metric) for metric, expr in metrics.items()),
        *(
            bool_or(array_contains("patterns", rule)).alias(rule)
            for rule in PAIR_POINTS
        ),
        *extra_aggs,
    )
    score = col("name_score") + col("pair_points")
    name_patterns = array_compact(
        array(*(when(col(rule), rule) for rule in NAME_POINTS))
    )
    return (
        with_name_flags(suspects, tables.config_lists, tables.suffix_rules)
        .join(totals.hint("merge"), "domain", "left")
        .fillna(dict.fromkeys(metrics, 0) | dict.fromkeys(PAIR_POINTS, False))
        .withColumns(
            {
                "detected_patterns": name_patterns,
                "score": score,
                "is_suspicious": score >= SUSPICIOUS_SCORE,
            }
        )
    )


# Internationalised domain name (IDN) homographs


def decode_label(label: str) -> str | None:
    """Decode a label to Unicode, or return ``None`` if it has the ``xn--`` prefix but invalid Punycode (RFC 3492)."""
    if not label.startswith(PUNYCODE_PREFIX):
        return label
    encoded = label.removeprefix(PUNYCODE_PREFIX)
    if encoded.rfind("-") == 0:
        return None
    try:
        # The UTF-8 round trip rejects lone surrogates, which the Punycode codec accepts.
        return encoded.encode("ascii").decode("punycode").encode().decode()
    except UnicodeError:
        return None


def find_homographs(names: DataFrame, tables: RuleTables) -> DataFrame:
    """Find non-ASCII homographs of each watchlist ``target`` among the distinct canonical ``names``.

    Every character of the decoded label must equal the target's or be confusable with it; ``replaced`` counts the
    latter. Labels are joined character by character, and a pair matches if all of its positions join.
    """

    @arrow_udf("string")
    def decode_labels(labels: pa.Array) -> pa.Array:
        return pa.array(map(decode_label, labels.to_pylist()), pa.string())

    # Filter first so that only IDNs are sent to the Python UDF.
    idns = names.where(
        col("domain").contains(PUNYCODE_PREFIX)
        | (octet_length("domain") > F.length("domain"))
    )
    suspect_chars = (
        with_suffix_parts(idns, "domain", tables.suffix_rules)
        .select(
            col("domain").alias("suspect"),
            decode_labels("label").alias("decoded_label"),
        )
        .where(octet_length("decoded_label") > F.length("decoded_label"))
        .withColumn("length", F.length("decoded_label"))
        .select(
            "*", posexplode(split("decoded_label", "")).alias("position", "character")
        )
    )

    watched = tables.config_lists.where(col("list_name") == "domains").select(
        col("entry").alias("target")
    )
    target_chars = with_suffix_parts(
        watched.distinct(), lower("target"), tables.suffix_rules
    ).select(
        "target",
        F.length("label").alias("length"),
        posexplode(split("label", "")).alias("position", "original"),
    )
    confusables = target_chars.join(
        tables.char_pairs.where(col("kind") == "confusable"), "original"
    ).drop("kind")
    char_variants, size = checkpointed(
        target_chars.withColumn("substitute", col("original"))
        .unionByName(confusables)
        .withColumnRenamed("substitute", "character")
        .distinct()
    )

    join_keys = ["length", "position", "character"]
    return (
        skew_join(
            suspect_chars, char_variants, join_keys, salt_by="suspect", table_size=size
        )
        .groupBy("target", "suspect", "decoded_label")
        .agg(
            count("*").alias("fitting"),
            count_if(col("character") != col("original")).cast("int").alias("replaced"),
        )
        .where((col("fitting") == F.length("decoded_label")) & (col("replaced") > 0))
        .drop("fitting")
    )


def idn_homographs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queried IDNs that decode to a homograph of a watchlist domain."""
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
    query_names = records.select(canonical("query_name").alias("domain")).distinct()
    return find_homographs(
        query_names, RuleTables(config_lists, char_pairs, suffix_rules)
    )
