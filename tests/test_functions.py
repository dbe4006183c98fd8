"""Test scalar expressions against known examples and the standard library."""

import random
import socket
from contextlib import suppress
from difflib import SequenceMatcher

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    forall,
    levenshtein,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.support import evaluate, suffix_rules, table, to_sorted_tuples
from zonesift.functions.expressions import full_days_between
from zonesift.operators.names import with_suffix_parts
from zonesift.plans import archive, audits, detection, history, hosting, reports


def assert_maps(
    spark, expression: Column, expected: dict, schema: str = "x string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, list(expected), schema)))
        == expected
    )


def test_split_by_last_two_labels(spark):
    parts = array(*detection.split_label_parts(col("x")))
    expected = {
        "a.b.shop.test": ["a.b", "shop", "shop.test"],
        "shop.test": ["", "shop", "shop.test"],
        "ns1.a.test.": ["ns1.a", "test", "test."],
        "localhost": ["", "localhost", "localhost"],
        "..test": ["", "", ".test"],
        "": ["", "", ""],
    }
    assert_maps(spark, parts, expected)


def test_split_by_suffix_rules(spark, either_join):
    expected = [
        ("", "", "", "", ""),
        ("A.B.Shop.CO.uk..", "A.B", "Shop", "CO.uk", "Shop.CO.uk"),
        ("a..uk", "a", "", "uk", ""),
        ("a.b.ck", "", "a", "b.ck", "a.b.ck"),
        ("a.unknown", "a", "unknown", "", ""),
        ("a.www.ck", "a", "www", "ck", "www.ck"),
        ("ck", "", "ck", "", ""),
        ("co.uk", "", "", "co.uk", ""),
    ]
    rules = suffix_rules(spark, "uk", "co.uk", "*.ck", "!www.ck")
    names_df = table(spark, "name string", [row[:1] for row in expected])
    assert to_sorted_tuples(with_suffix_parts(names_df, "name", rules)) == expected


def test_positional_chars_encode_position_and_code_point(spark):
    expected = {
        text: [(position << 21) + ord(char) for position, char in enumerate(text, 1)]
        for text in ("", "a😀é")
    }
    assert_maps(spark, detection.encode_positional_chars(col("x")), expected)


def test_match_ratio_equals_difflib(spark):
    rng = random.Random(1)
    pairs = [
        tuple("".join(rng.choices("abc😀", k=rng.randint(1, 14))) for _ in "ab")
        for _ in range(3000)
    ]
    ratios = evaluate(
        spark, detection.match_ratio(col("x"), col("y")), pairs, "x string, y string"
    )
    assert ratios == [SequenceMatcher(None, *pair).ratio() for pair in pairs]


def test_bounded_edit_distance_is_exact_for_multibyte_characters(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aéх€😀", k=rng.randint(0, 7))) for _ in range(6000)]
    pairs = list(zip(texts, reversed(texts)))
    distance = levenshtein("x", "y")

    def is_exact(threshold: Column) -> Column:
        bounded = call_function("levenshtein", col("x"), col("y"), threshold)
        return bounded == when(distance <= threshold, distance).otherwise(-1)

    all_exact = forall(sequence(lit(0), lit(5)), is_exact)
    assert all(evaluate(spark, all_exact, pairs, "x string, y string"))


def test_parse_ipv4_address_matches_inet_aton(spark):
    rng = random.Random(2)
    parts = [
        "",
        "0",
        "7",
        "08",
        "017",
        "0377",
        "0400",
        "255",
        "256",
        "0x",
        "0xfF",
        "0X100",
    ]
    parts += ["65535", "65536", "a", "-1"]
    parts += [
        "16777215",
        "16777216",
        "4294967295",
        "4294967296",
        "0" * 70 + "7",
        "0x" + "0" * 70 + "f",
        "9" * 30,
    ]
    addresses = [".".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(4000)]

    def ip_to_int(address: str) -> int | None:
        with suppress(OSError):
            return int.from_bytes(socket.inet_aton(address))

    assert evaluate(spark, hosting.parse_ipv4_address(col("x")), addresses) == list(
        map(ip_to_int, addresses)
    )


def test_strict_ipv4_parsing_and_private_ranges(spark):
    expected = {
        "9.255.255.255": None,
        "10.0.0.0": "10.0.0.0/8",
        "172.31.255.255": "172.16.0.0/12",
        "172.32.0.0": None,
        "169.254.0.1": "169.254.0.0/16",
        "010.0.0.1": None,
        "10.0.0.1\n": None,
        "10.1": None,
    }
    assert_maps(
        spark, hosting.private_range(hosting.parse_dotted_quad(col("x"))), expected
    )


def test_full_days_between_rounds_down(spark):
    age = full_days_between(timestamp_seconds(lit(0)), timestamp_seconds("x"))
    assert_maps(
        spark, age, {-3600: -1, 0: 0, 86_399: 0, 86_400: 1, None: None}, "x int"
    )


def test_links_resolve_against_site_root(spark):
    expected = {
        "/a/b": "https://Host.test/a/b",
        "g?y=/../x#s/./x": "https://Host.test/g?y=/../x#s/./x",
        "../../g": "https://Host.test/g",
        "/a/./b/../c/..": "https://Host.test/a/",
        "/a//b/.hidden/.": "https://Host.test/a//b/.hidden/",
        "//other.test/a/../b": "https://other.test/b",
        "HTTP://Other.test/../A": "HTTP://Other.test/A",
        "?q": "https://Host.test?q",
        "": "https://Host.test",
        "mailto:a@b.test": "mailto:a@b.test",
    }
    assert_maps(
        spark,
        archive.resolve_against_root(lit("https://Host.test/deep/page?x"), col("x")),
        expected,
    )


def test_extract_url_host(spark):
    expected = {
        "HTTP://a@b@WWW.X.test.:80?u=@y": "www.x.test",
        "https://x.test/a://b": "x.test",
        "x.test": "",
    }
    assert_maps(spark, audits.extract_url_host(col("x")), expected)


def test_parse_partition_date_returns_null_for_invalid_dates(spark):
    expected = {
        "/year=2024/month=02/day=29/": "2024-02-29",
        "/year=2025/month=02/day=29/": None,
        "/day=01/": None,
    }
    assert_maps(spark, history.folder_date(col("x")).cast("string"), expected)


def test_extract_page_title(spark):
    expected = {
        "<title> a &amp; b </title>": " a &amp; b ",
        "<title>open": "open",
        "<title>one<title>two</title>": "one",
        "</title><title></title>": "",
        '<title lang="en">a</title>': None,
        "<TITLE>a</TITLE>": None,
    }
    assert_maps(spark, reports.extract_page_title(col("x")), expected)


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("Jan  2 00:00:01 1970 GMT", 86_401),
        ("Jan 12 00:00:00 1970 GMT", 11 * 86_400),
        ("Feb 30 00:00:00 1970 GMT", None),
        ("Foo  2 00:00:00 1970 GMT", None),
        ("Jan  2 00:00:00 1970 CET", None),
    ],
)
def test_parse_certificate_time(spark, text, seconds):
    assert evaluate(
        spark, unix_seconds(audits.parse_certificate_time(col("x"))), [text]
    ) == [seconds]
