"""Tests for the detection job's output reports and input lists."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.errors import PySparkException

from tests.odd_rows import NOW
from tests.support import (
    read_json_lines,
    names,
    make_rule_tables,
    table,
    to_sorted_tuples,
)
from zonesift.operators.names import NAME_COLUMNS
from zonesift.plans import reports, reports_sql
from zonesift.plans.detection import Roles, extract_names_by_set, scored_pairs
from zonesift.plans.reports import Evidence
from zonesift.plans.scans import (
    read_json_lists,
    read_suffix_list,
    write_high_risk_report,
    rescore,
    scan_measurements,
)
from zonesift.sources.characters import default_char_pairs
from zonesift.sources.files import BatchLog

EXPECTED_PHISHING_MATCH = {
    "patterns": ["combo_squatting", "subdomain_impersonation", "brand_impersonation"],
    "similarity_score": 10,
}


@pytest.fixture(scope="module")
def rules(spark):
    return make_rule_tables(spark, ["portal.com", "portal.com", "chess-login.tk"])


@pytest.fixture
def measurements(tmp_path) -> str:
    """Write two raw files with different schemas and return their root directory."""
    (tmp_path / "raw" / "deeper").mkdir(parents=True)
    parquet.write_table(
        pa.table({"query_name": ["chess.com.", "chess.com", None]}),
        tmp_path / "raw" / "a.parquet",
    )
    parquet.write_table(
        pa.table({"as": ["1"], "mx_address": ["portal-login.com."]}),
        tmp_path / "raw/deeper/b.parquet",
    )
    return str(tmp_path / "raw")


@pytest.fixture(scope="module")
def evidence(spark) -> Evidence:
    base_row = {"domain_name": "Chess.com.", "observed_at": NOW, "probe_id": 1}
    return Evidence(
        table(
            spark,
            "dns_records",
            [
                {
                    "query_name": "chess.com.",
                    "query_type": "MX",
                    "response_type": "MX",
                    "mx_address": "m.test.",
                    "mx_preference": 10,
                },
                {
                    "query_name": "chess.com.",
                    "query_type": "A",
                    "response_type": "A",
                    "ip4_address": "192.0.2.1",
                },
                {"query_name": "chess.com.", "query_type": "TXT", "status_code": 2},
            ],
        ),
        table(
            spark,
            "whois_lookups",
            [base_row | {"lookup_id": 1, "creation_date": [NOW - timedelta(days=3)]}],
        ),
        table(spark, "tls_probes", [base_row | {"error_text": "handshake failed"}]),
        table(
            spark,
            "http_probes",
            [
                base_row | {"protocol": "https", "error_text": "refused"},
                base_row
                | {
                    "protocol": "http",
                    "status_code": 200,
                    "headers": [("a", "1"), ("a", "2")],
                    "body": "<title>Hi",
                },
            ],
        ),
    )


def test_scan_with_watch_list_as_suspects(spark, rules, measurements, tmp_path):
    scan_measurements(spark, measurements, rules, str(tmp_path / "report"), now=NOW)
    (summary,) = read_json_lines(tmp_path / "report" / "summary")
    matches = read_json_lines(tmp_path / "report" / "matches")
    assert (summary["analysis_date"], summary["total_domains"]) == (
        "2025-01-05 00:00:00",
        2,
    )
    assert (
        summary["target_domains"]
        == list(summary["suspicious_domains"])
        == ["chess-login.tk", "portal.com"]
    )
    assert {
        "domain": "chess-login.tk",
        "target": "chess.com",
        **EXPECTED_PHISHING_MATCH,
    } in matches
    entry = summary["suspicious_domains"]["chess-login.tk"]
    assert entry["detected_patterns"] == ["suspicious_tld"]
    assert entry["score"] == 2 + sum(
        match["similarity_score"]
        for match in matches
        if match["domain"] == entry["domain"]
    )


def test_scan_with_found_domains_as_suspects(spark, rules, measurements, tmp_path):
    report_dir = tmp_path / "report"
    scan = scan_measurements(
        spark,
        measurements,
        rules,
        str(report_dir),
        NOW,
        roles=Roles.FOUND_AS_SUSPECT,
        strip_dots=NAME_COLUMNS,
    )
    results = {
        result["domain"]: result for result in read_json_lines(report_dir / "results")
    }
    assert results["portal-login.com"]["target_similarity"] == {
        "portal.com": {"target": "portal.com", **EXPECTED_PHISHING_MATCH}
    }
    assert (
        results["chess.com"]["is_suspicious"],
        results["chess.com"]["target_similarity"],
    ) == (False, {})
    assert to_sorted_tuples(scan.pairs) == [
        ("portal.com", "portal-login.com", *EXPECTED_PHISHING_MATCH.values())
    ]


@pytest.mark.parametrize("folder", ["absent", "."])
def test_scan_without_measurements_writes_nothing(spark, rules, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        scan_measurements(
            spark, str(tmp_path / folder), rules, str(tmp_path / "report"), NOW
        )
    assert not list(tmp_path.iterdir())


def test_extract_names_by_set_uses_available_columns(spark):
    record_sets = {
        "both": table(
            spark, "query_name string, ns_address string", [("a.test.", "n.test.")]
        ),
        "queries": table(spark, "query_name string", [("a.test",), (".",)]),
        "neither": table(spark, "rtt float", [(1.0,)]),
    }
    assert to_sorted_tuples(extract_names_by_set(record_sets)) == [
        ("", ["queries"]),
        ("a.test", ["both", "queries"]),
        ("n.test.", ["both"]),
    ]


def test_high_risk_report_includes_detailed_analysis(spark, rules, evidence, tmp_path):
    pairs = scored_pairs(
        names(spark, "CHESS.com", "porta1.net"), rules, Roles.WATCH_AS_SUSPECT
    )
    write_high_risk_report(
        pairs, evidence, rules.suffix_rules, str(tmp_path / "report"), now=NOW
    )
    documents = {
        document["domain"]: document
        for document in read_json_lines(tmp_path / "report")
    }
    assert documents.keys() == {"CHESS.com", "porta1.net"}
    assert documents["CHESS.com"]["analysis_date"] == "2025-01-05 00:00:00"
    assert documents["CHESS.com"]["detailed_analysis"]["whois_info"]["age_days"] == 3
    assert documents["porta1.net"]["detailed_analysis"]["ip_addresses"] == []


def test_report_is_not_written_without_high_risk_pairs(
    spark, rules, evidence, tmp_path
):
    pairs = scored_pairs(names(spark, "portal.net"), rules, Roles.WATCH_AS_SUSPECT)
    assert write_high_risk_report(
        pairs, evidence, rules.suffix_rules, str(tmp_path / "report"), NOW
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_nested_report_records_errors_per_source(spark, rules, evidence, tmp_path):
    documents = reports.dossiers(
        names(spark, "chess.com", "CHESS.COM.", "", None),
        evidence,
        rules.suffix_rules,
        NOW,
    )
    documents.select("dossier.*").write.json(
        str(tmp_path / "out"), ignoreNullFields=False
    )
    (report,) = read_json_lines(tmp_path / "out")
    assert len(report["dns_records"]) == 41
    assert {
        record_type: answers
        for record_type, answers in report["dns_records"].items()
        if answers
    } == {
        "A": ["192.0.2.1"],
        "MX": ["m.test. 10"],
    }
    assert report["dns_errors"] == {"TXT": "server failure"}
    assert (report["ssl_info_error"], report["whois_info_error"]) == (
        "handshake failed",
        None,
    )
    assert report["http_info"]["https"]["error"] == "refused"
    assert (
        report["http_info"]["http"]["title"],
        report["http_info"]["http"]["headers"],
    ) == ("Hi", {"a": "2"})
    assert [flag for flag, is_set in report["security_checks"].items() if is_set] == [
        "is_newly_registered"
    ]


def test_nested_reports_match_flat_report(spark, data_dir, duck):
    columns = (
        "domain",
        "registered_domain",
        "ip_addresses",
        "registrar",
        "age_days",
        "has_ssl",
        "uses_cloudflare",
    )
    expected = duck.sql(
        f"SELECT {', '.join(columns)} FROM ({reports_sql.DOMAIN_REPORTS})"
    ).fetchall()
    assert to_sorted_tuples(
        reports.write_domain_reports(spark, data_dir), *columns
    ) == sorted(expected, key=repr)


def test_rescore_scores_only_new_watch_list_entries(spark, tmp_path):
    domains = names(spark, "portal.net", "chess.net", "waves.net")
    store_dir = str(tmp_path)
    rescore(domains, make_rule_tables(spark, ["portal.com", "chess.com"]), store_dir)
    updated_rules = make_rule_tables(spark, ["chess.com", "waves.com"])
    assert to_sorted_tuples(
        rescore(domains, updated_rules, store_dir),
        "target",
        "suspect",
        "change",
        "version",
    ) == [
        ("chess.com", "chess.net", "kept", 1),
        ("portal.com", "portal.net", "removed", 1),
        ("waves.com", "waves.net", "added", 2),
    ]
    stored_pairs = spark.read.parquet(*BatchLog(spark, store_dir).folders()).dropna(
        subset="suspect"
    )
    assert to_sorted_tuples(stored_pairs.drop("version")) == to_sorted_tuples(
        scored_pairs(domains, updated_rules)
    )


def test_reads_lists_from_json_documents(spark, tmp_path):
    json_path = tmp_path / "lists.json"
    json_path.write_text(
        json.dumps({"domains": ["a.test", "b.test"], "note": 1}, indent=2)
    )
    entries = read_json_lists(
        spark, {"domains": str(json_path), "keywords": str(json_path)}
    )
    assert to_sorted_tuples(entries) == [("domains", "a.test"), ("domains", "b.test")]


def test_malformed_json_raises_instead_of_returning_empty_list(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "broken.json").write_text('{"domains": ["a.te')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_lists(spark, {"domains": str(tmp_path / "broken.json")}).collect()


def test_read_suffix_list_skips_comments_and_private_domains(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// note\ncom\n\n*.ck more words\n// ===BEGIN PRIVATE DOMAINS===\npages.test\n"
    )
    assert to_sorted_tuples(read_suffix_list(spark, str(tmp_path / "list.dat"))) == [
        ("*.ck",),
        ("com",),
    ]


def test_default_char_pairs(spark):
    pairs = set(to_sorted_tuples(default_char_pairs(spark)))
    assert {
        ("confusable", "o", "0"),
        ("confusable", "e", "é"),
        ("confusable", "9", "𝟡"),
        ("keyboard", "s", "w"),
    } <= pairs
    assert (
        not {("keyboard", "q", "z"), ("keyboard", "a", "a"), ("confusable", "f", "ﬁ")}
        & pairs
    )
