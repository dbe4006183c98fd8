"""Domain name extraction from DNS measurements, and parsing with public suffix rules."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    when,
)

from zonesift.functions.expressions import canonical
from zonesift.operators.sizes import Size, build_size_aggregates
from zonesift.operators.skew import fits_broadcast

# Queried names, alias targets, mail hosts and name servers.
NAME_COLUMNS = ("query_name", "cname_name", "mx_address", "ns_address")
QUERY_NAME_ONLY = ("query_name",)


def extract_names(
    records: DataFrame, strip_dots: Collection[str] = QUERY_NAME_ONLY
) -> Column:
    """Return an array column of the domain names in each record. The array may contain nulls.

    Names are unchanged, except that trailing dots are removed from the columns in ``strip_dots``. Schemas vary
    between measurement files, so name columns missing from ``records`` are skipped.
    """
    names = [
        rtrim(column, lit(".")) if column in strip_dots else col(column)
        for column in NAME_COLUMNS
        if column in records.columns
    ]
    return array(*names).cast("array<string>")


def explode_names(
    records: DataFrame,
    *keep_columns: Column | str,
    strip_dots: Collection[str] = QUERY_NAME_ONLY,
) -> DataFrame:
    """Return one row per non-null name from :func:`extract_names`, as ``domain``, alongside ``keep_columns``."""
    exploded = records.select(
        *keep_columns, explode(extract_names(records, strip_dots)).alias("domain")
    )
    return exploded.where(col("domain").isNotNull())


def with_suffix_parts(
    df: DataFrame, name: Column | str, suffix_rules: DataFrame
) -> DataFrame:
    """Add the ``subdomain``, ``label``, ``suffix`` and ``registered_domain`` columns parsed from ``name``.

    A ``rule_text`` is plain (``co.uk``), a wildcard (``*.ck``) or an exception (``!www.ck``). Exceptions take
    precedence; otherwise the longest match applies. Parts preserve the name's case, and missing parts are empty
    strings. A name with no known suffix has no registered domain.

    The rules are joined once per suffix depth, shortest first, which avoids exploding and regrouping the names.
    """
    rule = lower("rule_text")
    rule_suffix = regexp_replace(rule, r"^(!|\*\.)", "")
    max_depth_expr = F.max(F.size(split(rule_suffix, r"\.")))
    max_depth, *size = (
        suffix_rules.coalesce(1)
        .agg(max_depth_expr, *build_size_aggregates(suffix_rules))
        .first()
    )
    can_broadcast = fits_broadcast(df.sparkSession, Size(*size))
    # Rules small enough to broadcast also fit in one partition, where they can be grouped without a shuffle.
    grouped = (
        (suffix_rules.coalesce(1) if can_broadcast else suffix_rules)
        .withColumn("tail", rule_suffix)
        .groupBy("tail")
    )
    suffix_lookup = grouped.agg(
        bool_or(rule == col("tail")).alias("is_plain"),
        bool_or(rule.startswith("*.")).alias("is_wildcard"),
        bool_or(rule.startswith("!")).alias("is_exception"),
    )
    if can_broadcast:
        suffix_lookup = broadcast(suffix_lookup)

    dot = lit(".")
    bare_name = col("bare_name")
    label_count = col("label_count")
    matched = df.withColumn("bare_name", rtrim(name, dot)).withColumns(
        {
            "lower_name": lower(bare_name),
            "label_count": octet_length(bare_name)
            - octet_length(replace(bare_name, dot))
            + 1,
        }
    )
    exception_depths = []
    match_depths = []
    for depth in range(1, (max_depth or 0) + 1):
        columns = [f"{column}_{depth}" for column in suffix_lookup.columns]
        suffix, is_plain, is_wildcard, is_exception = map(col, columns)
        ends_with_suffix = (substring_index("lower_name", ".", -depth) == suffix) & (
            label_count >= depth
        )
        matched = matched.join(suffix_lookup.toDF(*columns), ends_with_suffix, "left")
        exception_depths.insert(0, when(is_exception, depth - 1))
        match_depths.insert(
            0,
            when(is_wildcard & (label_count > depth), depth + 1).when(is_plain, depth),
        )

    # The own_count column is the number of labels before the public suffix.
    labels = col("labels")
    prefix_count = col("own_count")
    split_names = matched.select(
        *df.columns,
        split(bare_name, r"\.").alias("labels"),
        (label_count - coalesce(*exception_depths, *match_depths, lit(0))).alias(
            "own_count"
        ),
    )
    parts = split_names.select(
        *df.columns,
        array_join(F.slice(labels, 1, greatest(prefix_count - 1, lit(0))), ".").alias(
            "subdomain"
        ),
        coalesce(get(labels, prefix_count - 1), lit("")).alias("label"),
        array_join(F.slice(labels, prefix_count + 1, F.size(labels)), ".").alias(
            "suffix"
        ),
    )
    is_registered = (col("label") != "") & (col("suffix") != "")
    return parts.withColumn(
        "registered_domain",
        when(is_registered, concat("label", dot, "suffix")).otherwise(""),
    )


def get_registered_names(
    df: DataFrame, name: str, suffix_rules: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return the distinct canonical ``name`` values that have a registered domain, as ``domain`` with its parts.

    ``keep_columns`` are passed through to the result.
    """
    names = df.select(canonical(name).alias("domain"), *keep_columns).distinct()
    return with_suffix_parts(names, "domain", suffix_rules).where(
        (col("label") != "") & (col("suffix") != "")
    )
