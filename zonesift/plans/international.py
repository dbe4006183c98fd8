"""Internationalised domain names (IDNs): ASCII encoding and registered domain lookup, including Unicode suffixes.

DNS encodes non-ASCII labels as Punycode (RFC 3492), while users and the public suffix list write them in Unicode.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from zonesift.functions.expressions import canonical
from zonesift.operators.names import with_suffix_parts
from zonesift.plans.detection import PUNYCODE_PREFIX
from zonesift.sources.files import ensure_checkpoint_dir


def to_punycode(name: Column) -> Column:
    """Encode the non-ASCII labels of a domain name as Punycode, without normalisation, validation or length limits.

    ASCII labels are unchanged, including malformed Punycode. Only names that need encoding are sent to the Python UDF.
    """

    def encode_label(label: str) -> str:
        return (
            label
            if label.isascii()
            else PUNYCODE_PREFIX + label.encode("punycode").decode()
        )

    @arrow_udf("string")
    def encode_names(names: pa.Array) -> pa.Array:
        dict_array = names.dictionary_encode()
        ascii_names = [
            ".".join(map(encode_label, domain.split(".")))
            for domain in dict_array.dictionary.to_pylist()
        ]
        return pa.array(ascii_names, pa.string()).take(dict_array.indices)

    has_non_ascii = octet_length(name) > length(name)
    return coalesce(encode_names(when(has_non_ascii, make_valid_utf8(name))), name)


def with_ascii_rules(suffix_rules: DataFrame) -> DataFrame:
    """Return each ``rule_text`` plus the ASCII form of each Unicode rule, so that names match in either encoding."""
    ensure_checkpoint_dir(suffix_rules.sparkSession)
    rule = lower("rule_text")
    ascii_rule = concat(
        regexp_extract(rule, "^!?", 0), to_punycode(regexp_replace(rule, "^!", ""))
    )
    # A plan references the rules many times, so checkpoint them to avoid rerunning the Python UDF.
    return suffix_rules.select(
        explode(array_distinct(array(rule, ascii_rule))).alias("rule_text")
    ).checkpoint()


def get_ascii_registrations(names: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Return each distinct canonical ``domain`` with its ``ascii_name`` and that name's ``suffix`` and
    ``registered_domain`` (both empty if no suffix matches). ``spellings`` counts the domains sharing that ASCII form.

    The Unicode and Punycode forms of a name map to the same registered domain, whichever encoding the rules use.
    """
    domains = names.select(canonical("domain").alias("domain")).dropna().distinct()
    # A label has at most two encodings, so each window partition is small.
    variant_count = count("*").over(Window.partitionBy("ascii_name"))
    encoded = domains.withColumn("ascii_name", to_punycode(col("domain"))).withColumn(
        "spellings", variant_count
    )
    parsed = with_suffix_parts(encoded, "ascii_name", with_ascii_rules(suffix_rules))
    return parsed.select(
        "domain", "ascii_name", "suffix", "registered_domain", "spellings"
    )
