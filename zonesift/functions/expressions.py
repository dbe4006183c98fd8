"""Expressions for comparing domain names, timestamps and labels, shared to keep join keys consistent across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bit_count,
    bitwise_not,
    call_function,
    col,
    concat,
    date_from_unix_date,
    floor,
    instr,
    left,
    length,
    lit,
    lower,
    ltrim,
    md5,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    split,
    substr,
    substring,
    substring_index,
    unix_micros,
)

from zonesift.sources.schemas import DATE_PARTITION_PATTERN

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
MICROS_PER_DAY = 1000 * MILLIS_PER_DAY

# Strict IPv4 format: four decimal octets with no leading zeros or whitespace.
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def canonical(name: Column | str) -> Column:
    """Normalize a domain name for use as a join key: lowercase, no trailing dots, and null if the result is empty."""
    return nullif(rtrim(lower(name), lit(".")), lit(""))


def storage_name(url: Column | str) -> Column:
    """Build a readable, filesystem-safe storage name that is unique to the URL."""
    base_name = replace(substring_index(url, "/", -1), lit(".parquet"))
    slug = substring(regexp_replace(base_name, "[^A-Za-z0-9]+", "-"), 1, 80)
    return concat(slug, lit("-"), md5(url))


def folder_date(url: Column) -> Column:
    """Parse the date from a URL's ``year=/month=/day=`` partition path, returning null if missing or invalid."""
    partition_path = regexp_extract(url, DATE_PARTITION_PATTERN, 0)
    return regexp_replace(partition_path, DATE_PARTITION_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )


def utc_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_millis / MILLIS_PER_DAY).cast("int"))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between two timestamps, rounding down: -1 if ``end`` is just before ``start``."""
    return floor((unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY).cast("int")


def char_bitmask(text: Column | str) -> Column:
    """Hash the characters of a string into a 64-bit mask for :func:`min_missing_chars`."""
    one = lit(1).cast("long")
    return aggregate(
        split(text, ""),
        lit(0).cast("long"),
        lambda mask, char: mask.bitwiseOR(
            call_function("shiftleft", one, F.ascii(char))
        ),
    )


def min_missing_chars(mask_col: str, other_mask_col: str) -> Column:
    """Return a lower bound on how many characters of one string the other lacks, given their bitmask columns.

    This takes two machine instructions, so the rules use it to prune most candidates before comparing strings.
    """
    return bit_count(bitwise_not(other_mask_col).bitwiseAND(col(mask_col)))


def swap_adjacent_chars(text: Column, position: Column) -> Column:
    """Swap the character at the 1-based ``position`` with the next one."""
    return overlay(text, reverse(substring(text, position, 2)), position)


def has_adjacent_keyword(label: Column, brand: Column, keywords: DataFrame) -> Column:
    """Check if the whole text before or after the first ``brand`` in ``label`` is a keyword, minus joining hyphens."""
    start = instr(label, brand)
    hyphen = lit("-")
    prefix = left(label, start - 1)
    suffix = substr(label, start + length(brand))
    prefix_is_keyword = (prefix != "") & rtrim(prefix, hyphen).isin(keywords)
    suffix_is_keyword = (suffix != "") & ltrim(suffix, hyphen).isin(keywords)
    return label.contains(brand) & (prefix_is_keyword | suffix_is_keyword)


def has_token(label: Column, brand: Column) -> Column:
    """Check if ``brand`` is one of multiple tokens in ``label``, split on hyphens only or on underscores only."""
    is_hyphen_token = label.contains("-") & array_contains(split(label, "-"), brand)
    is_underscore_token = label.contains("_") & array_contains(split(label, "_"), brand)
    return is_hyphen_token | is_underscore_token
