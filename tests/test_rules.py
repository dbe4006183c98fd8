"""Test the lookalike rules on worked examples, and their equi-joins against brute-force pairwise comparison."""

import random

import pytest
from pyarrow import parquet

from tests.support import (
    TABLE_SCHEMAS,
    arrow_table,
    assert_same_table,
    connect,
    names,
    make_rule_tables,
    load_tables,
    to_sorted_tuples,
)
from zonesift.operators.skew import skew_join
from zonesift.operators.text_keys import with_typo_keys
from zonesift.plans import detection, detection_sql, portfolio, portfolio_sql
from zonesift.plans.detection import (
    HIGH_RISK_SCORE,
    PAIR_POINTS,
    Roles,
    RuleTables,
    decode_label,
    find_homographs,
)
from zonesift.plans.shared_sql import NAMED_RECORDS, suffix_parts_sql

CHAR, TYPO, COMBO, SUBDOMAIN, BRAND = PAIR_POINTS

EXAMPLES = {
    ("noodle.com", "n00dle.com"): [CHAR],
    ("noodle.com", "noddle.com"): [TYPO, BRAND],
    ("noodle.com", "noodel.com"): [TYPO, BRAND],
    ("noodle.com", "nodle.com"): [TYPO, BRAND],
    ("noodle.com", "noodle.net"): [TYPO, COMBO],
    ("noodle.com", "noodle.com"): None,
    ("noodle.com", "NOODLE.com"): [BRAND],
    ("noodle.com", "noodle.com."): [COMBO, SUBDOMAIN],
    ("noodle.com", "www.noodle.com"): [TYPO],
    ("noodle.com", "login.noodle.com"): [TYPO, SUBDOMAIN],
    ("noodle.com", "noodle.evil.com"): [COMBO, SUBDOMAIN, BRAND],
    ("noodle.com", "noodle-login.com"): [COMBO, SUBDOMAIN, BRAND],
    ("noodle.com", "loginsnoodle.com"): None,
    ("www.noodle.com", "www.noodle.com"): [BRAND],
    ("modem.com", "rnodem.com"): [CHAR, BRAND],
    ("portal.com", "porta1.com"): [CHAR, TYPO, BRAND],
    ("my-bank.com", "my-bank-login.com"): [COMBO, SUBDOMAIN, BRAND],
    (".com", ".net"): [TYPO, COMBO],
    ("abcde.com", "abcdx.com"): [BRAND],
    # Far longer than DNS allows, with the match at the very end.
    ("noodle.com", "xy" * 2000 + "-noodle.com"): [SUBDOMAIN, BRAND],
}


def test_examples_match_expected_patterns_and_scores(spark):
    targets, suspects = map(set, zip(*EXAMPLES))
    pairs = detection.scored_pairs(
        names(spark, *suspects), make_rule_tables(spark, list(targets))
    ).collect()
    patterns = {(pair.target, pair.suspect): pair.patterns for pair in pairs}
    assert {pair: patterns.get(pair) for pair in EXAMPLES} == EXAMPLES
    assert all(
        pair.similarity_score == sum(map(PAIR_POINTS.get, pair.patterns))
        for pair in pairs
    )


def test_broad_rules_alone_score_below_high_risk_threshold():
    assert PAIR_POINTS[CHAR] + PAIR_POINTS[BRAND] < HIGH_RISK_SCORE


def _add_typos(rng: random.Random, label: str) -> str:
    chars = list(label)
    for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4, 6])):
        index = rng.randint(0, len(chars))
        pair = chars[index : index + 2]
        new_char = rng.choice("abmrn1l-_é")
        chars[index : index + 2] = rng.choice(
            [pair[::-1], pair[1:], [new_char, *pair], [new_char, *pair[1:]]]
        )
    return "".join(chars)


@pytest.fixture(scope="module")
def crowded_names(spark, tmp_path_factory) -> str:
    """Write tables where nearly every name resembles a watch list entry, covering every rule and label length."""
    rng = random.Random(3)
    labels = [
        "".join(rng.choices("abmrnl", k=length)) for length in (*range(18), 21, 26, 40)
    ] + ["a-b", "m_é1"]
    watch_list = [
        rng.choice(["", "", "www.", "AB."]) + label + rng.choice([".test", ".co.xa"])
        for label in labels
    ]
    templates = [
        "{}",
        "{}.test",
        "{}.test",
        "{}.test",
        "{}.xa.",
        "{}.co.xa",
        "{}.x.test",
        "go.{}.test",
        "a_go.b{}.test",
    ]
    templates += [
        "go-{}.test",
        "{}--go.test",
        "{}_go.test",
        "ab{}.test",
        "a-{}-b.test",
        "WWW.{}.TEST",
    ]
    observed = [
        rng.choice(templates).format(_add_typos(rng, rng.choice(labels)))
        for _ in range(2500)
    ]
    pairs = [("confusable", *pair) for pair in ("l1", "aé", "ba", ("m", "rn"))]
    pairs += [("keyboard", *pair) for pair in ("mn", "b-")]
    entries = [("domains", name) for name in [*watch_list, "ab", ""]] + [
        ("keywords", word) for word in ("go", "ab", "")
    ]
    rows_by_table = {
        "dns_records": [
            {"query_name": name, "cname_name": name, "status_code": 0}
            for name in observed
        ],
        "config_lists": entries,
        "brand_portfolio": [
            (i % 3, name) for i, name in enumerate(watch_list + observed[:150])
        ],
        "char_pairs": pairs,
        "suffix_rules": [("test", "exact"), ("xa", "exact"), ("co.xa", "exact")],
    }
    tables_dir = tmp_path_factory.mktemp("crowded")
    for name in TABLE_SCHEMAS:
        parquet.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("roles", Roles)
def test_key_joins_match_brute_force(spark, crowded_names, roles):
    join_inputs = [detection_sql.WATCHED_NAMES, detection_sql.FOUND_NAMES]
    expected = connect(crowded_names).sql(
        detection_sql.scored_pairs(
            *join_inputs[:: 1 if roles is Roles.FOUND_AS_SUSPECT else -1]
        )
    )
    domains = detection.found_domains(spark, crowded_names)
    tables = load_tables(spark, crowded_names, RuleTables)
    assert_same_table(
        detection.scored_pairs(domains, tables, roles).toArrow(),
        expected.to_arrow_table(),
    )
    expected_high_risk = expected.filter(
        f"similarity_score >= {HIGH_RISK_SCORE}"
    ).to_arrow_table()
    assert_same_table(
        detection.find_high_risk_pairs(domains, tables, roles).toArrow(),
        expected_high_risk,
    )


@pytest.mark.parametrize("crowded_key", [1, 1000])
def test_portfolio_typosquats_are_complete_at_any_hot_key_threshold(
    spark, crowded_names, crowded_key, either_join
):
    actual = portfolio.portfolio_typosquats(
        spark, crowded_names, crowded_key=crowded_key
    )
    assert_same_table(
        actual.toArrow(),
        connect(crowded_names).sql(portfolio_sql.PORTFOLIO_TYPOSQUATS).to_arrow_table(),
    )


def test_unmatched_typo_keys_are_filtered_before_shuffle(
    spark, monkeypatch, without_broadcast
):
    def make_typo_keys(role: str, *labels: str):
        df = names(spark, *labels).selectExpr(
            f"domain AS {role}", f"domain AS {role}_label"
        )
        return with_typo_keys(df, role, exact_if_short=True)

    def skew_join_spy(df, *args, **kwargs):
        input_counts.append(df.count())
        return skew_join(df, *args, **kwargs)

    input_counts = []
    unmatched = [f"{i:012}" for i in range(300)]
    monkeypatch.setattr(portfolio, "skew_join", skew_join_spy)
    candidates = portfolio._find_typo_candidates(
        make_typo_keys("target", "portal"),
        make_typo_keys("suspect", "protal", *unmatched),
        1000,
        2,
    )
    assert set(to_sorted_tuples(candidates, "target", "suspect")) == {
        ("portal", "protal")
    }
    assert 0 < sum(input_counts) < len(unmatched)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (portfolio.portfolio_combo_squats, portfolio_sql.PORTFOLIO_COMBO_SQUATS),
        (portfolio.approx_similar_portfolio_names, portfolio_sql.SIMILAR_LABELS),
        (portfolio.typo_families, portfolio_sql.SINGLE_ERROR_FAMILIES),
    ],
    ids=["containment", "trigrams", "families"],
)
def test_label_joins_match_reference_sql(
    spark, crowded_names, query, statement, either_join
):
    assert_same_table(
        query(spark, crowded_names).toArrow(),
        connect(crowded_names).sql(statement).to_arrow_table(),
    )


def test_decode_label_handles_valid_and_invalid_punycode():
    expected = {
        "plain": "plain",
        "xn--bcher-kva": "bücher",
        "xn--!!": None,
        "xn--é": None,
        "xn--ib9b": None,
    }
    assert {label: decode_label(label) for label in expected} == expected


def test_homographs_require_all_differing_characters_to_be_confusable(
    spark, either_join
):
    tables = make_rule_tables(spark, ["www.Cocoa.com", "côte.com"])
    suspects = names(
        spark,
        "a.xn--cco-gla1g.net",
        "сосоа.org",
        "c0coa.com",
        "cöcox.com",
        "cöcoas.com",
        "côte.net",
    )
    assert to_sorted_tuples(find_homographs(suspects, tables)) == [
        ("www.Cocoa.com", "a.xn--cco-gla1g.net", "cócoá", 2),
        ("www.Cocoa.com", "сосоа.org", "сосоа", 5),
    ]


def test_homographs_match_brute_force(spark, data_dir, duck):
    def fetch_labels(statement: str) -> list[tuple[str, str]]:
        return duck.sql(
            f"SELECT name, lower(label) FROM ({suffix_parts_sql(statement)})"
        ).fetchall()

    confusables = set(
        duck.sql(
            "SELECT original, substitute FROM char_pairs WHERE kind = 'confusable'"
        ).fetchall()
    )
    targets = fetch_labels(
        "SELECT entry AS name FROM config_lists WHERE list_name = 'domains'"
    )
    expected = []
    for suspect, encoded in fetch_labels(
        f"SELECT domain AS name FROM ({NAMED_RECORDS})"
    ):
        decoded = decode_label(encoded) or ""
        for target, label in targets:
            diffs = [pair for pair in zip(label, decoded) if pair[0] != pair[1]]
            if (
                not decoded.isascii()
                and len(decoded) == len(label)
                and diffs
                and confusables.issuperset(diffs)
            ):
                expected.append((target, suspect, decoded, len(diffs)))
    assert expected
    assert to_sorted_tuples(detection.idn_homographs(spark, data_dir)) == sorted(
        expected, key=repr
    )
