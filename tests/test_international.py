"""Internationalized domain names and suffix rules in Unicode and Punycode."""

from pyspark.sql.functions import col

from tests.support import evaluate, names, suffix_rules, to_sorted_tuples
from zonesift.operators.names import get_registered_names, with_suffix_parts
from zonesift.plans.international import to_punycode, get_ascii_registrations
from zonesift.plans.scans import read_suffix_list


def test_to_punycode_encodes_only_non_ascii_labels(spark):
    expected = {
        "www.bücher.рф": "www.xn--bcher-kva.xn--p1ai",
        "他们为什么不说中文": "xn--ihqwcrb4cv8a8dqg056pqjye",
        "xn--!..straße": "xn--!..xn--strae-oqa",
        "a" * 70 + "ü": f"xn--{'a' * 70}-tih",
        "": "",
        None: None,
    }
    assert evaluate(spark, to_punycode(col("x")), list(expected)) == list(
        expected.values()
    )


def test_suffix_list_rules_match_unicode_and_punycode(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// xn--p1ai\nрф\n*.测试\n!été.测试\n", encoding="utf-8"
    )
    domains_df = names(
        spark,
        "www.shop.xn--p1ai",
        "www.shop.рф",
        "a.b.c.xn--0zwm56d",
        "a.xn--t-9fab.xn--0zwm56d",
    )
    registered_df = get_registered_names(
        domains_df, "domain", read_suffix_list(spark, f"{tmp_path}/list.dat")
    )
    expected = {"shop.xn--p1ai", "shop.рф", "b.c.xn--0zwm56d", "xn--t-9fab.xn--0zwm56d"}
    assert {row.registered_domain for row in registered_df.collect()} == expected


def test_suffix_rules_table_is_not_converted_to_punycode(spark):
    assert (
        with_suffix_parts(
            names(spark, "shop.xn--p1ai"), "domain", suffix_rules(spark, "рф")
        )
        .first()
        .suffix
        == ""
    )


def test_encoding_variants_map_to_same_registered_domain(spark):
    variants = ["bücher.xn--p1ai", "bücher.рф", "xn--bcher-kva.xn--p1ai"]
    domains_df = names(spark, *variants, "BÜCHER.РФ.", "a.unknown", ".", None)
    encoded = variants[-1]
    result_df = get_ascii_registrations(domains_df, suffix_rules(spark, "РФ"))
    expected = [("a.unknown", "a.unknown", "", "", 1)] + [
        (name, encoded, "xn--p1ai", encoded, 3) for name in variants
    ]
    assert to_sorted_tuples(result_df) == expected
