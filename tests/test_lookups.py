"""Test network lookups. All responses are mocked, so no test accesses the network."""

import io
import socket
from datetime import timedelta
from unittest.mock import MagicMock

import pytest

from tests.odd_rows import NOW
from tests.support import TABLE_SCHEMAS, names, suffix_rules, table, to_sorted_tuples
from zonesift.plans.lookups import look_up
from zonesift.plans.reports import (
    Evidence,
    get_latest_responses,
    build_domain_facts,
    dossiers,
)
from zonesift.sources import network
from zonesift.sources.network import Network, parse_certificate


def test_source_failures_are_isolated_and_requests_are_deduplicated(spark, tmp_path):
    created_at = NOW - timedelta(days=2)

    def simulate_request(request: str) -> None:
        with open(tmp_path / "questions", "a") as request_log:
            request_log.write(f"{request}\n")
        if request in ("tls a.shop.test", "https://a.shop.test/", "dns gone.test"):
            raise TimeoutError("timed out")

    class FakeNetwork(Network):
        def addresses(self, name):
            return simulate_request(f"dns {name}") or ["192.0.2.1"]

        def registration(self, domain):
            return simulate_request(f"whois {domain}") or {
                "creation_date": [created_at]
            }

        def certificate(self, name):
            return simulate_request(f"tls {name}") or parse_certificate(
                {"issuer": ((("commonName", "CA"),),), "version": 3}
            )

        def page(self, url):
            return simulate_request(url) or {
                "status_code": 200,
                "headers": [("Server", "x")],
                "body": "<title>Hi",
            }

        def location(self, ip):
            return simulate_request(f"where {ip}") or {"latitude": "not a number"}

    rules = suffix_rules(spark, "test")
    domains_df = names(spark, "a.shop.test", "b.shop.test", "gone.test")
    observations = look_up(
        domains_df.union(names(spark, "B.SHOP.test.", None)),
        rules,
        FakeNetwork(),
        str(tmp_path),
    )

    failed_df = observations.outcomes().dropna(subset="error_text")
    assert to_sorted_tuples(failed_df, "domain", "source") == [
        *(
            ("a.shop.test", source)
            for source in ("http_probes", "locations", "tls_probes")
        ),
        ("b.shop.test", "locations"),
        ("gone.test", "dns_answers"),
    ]
    logs = [
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}.parquet")
        for name in Evidence._fields[1:]
    ]
    evidence = Evidence(table(spark, "dns_records", []), *logs)
    assert to_sorted_tuples(
        build_domain_facts(domains_df, evidence, rules, NOW),
        "domain",
        "age_days",
        "issuer_name",
        "protocol",
    ) == [
        ("a.shop.test", 2, None, "http"),
        ("b.shop.test", 2, "CA", "https"),
        ("gone.test", 2, "CA", "https"),
    ]
    dossiers_df = dossiers(domains_df, observations.as_evidence(), rules, NOW)
    assert dict(to_sorted_tuples(dossiers_df, "domain", "dossier.dns_errors"))[
        "gone.test"
    ] == {"A": "timed out"}
    requests = (tmp_path / "questions").read_text().splitlines()
    assert len(requests) == len(set(requests)) == 3 + 2 + 3 + 4 + 1


@pytest.fixture
def replies(monkeypatch) -> dict[str, bytes]:
    """Return a mutable map of host to mock response. DNS and connections are patched, so no socket is opened."""
    responses_by_host: dict[str, bytes] = {}

    def fake_create_connection(address, *args, **kwargs):
        connection = MagicMock()
        connection.__enter__.return_value = connection
        connection.makefile.return_value = io.BytesIO(responses_by_host[address[0]])
        return connection

    def fake_getaddrinfo(name, port):
        return [(None, ("10.0.0.1" if name == "inside.test" else "198.41.0.4", 0))]

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", fake_create_connection)
    monkeypatch.setattr(socket, "getaddrinfo", fake_getaddrinfo)
    return responses_by_host


def test_registration_queries_tld_whois_server(replies):
    replies["whois.iana.org"] = b"domain: TEST\nwhois:  registry.test\n"
    replies["registry.test"] = (
        b"  Registrar URL: x\r\n  Registrar: Names Ltd\r\n  Creation Date: 2025-01-05T00:00:00Z\r\n"
        b"  Updated Date: soon\r\n  Name Server: NS1.TEST\r\n  Name Server:\r\n  Name Server: NS2.TEST\r\n"
    )
    assert Network().registration("shop.test") == {
        "registrar": "Names Ltd",
        "creation_date": [NOW],
        "expiration_date": None,
        "updated_date": None,
        "name_servers": ["NS1.TEST", "NS2.TEST"],
    }
    replies["registry.test"] = b"No match for SHOP.TEST"
    with pytest.raises(LookupError):
        Network().registration("shop.test")


def test_page_records_redirects_and_returns_http_error_responses(replies):
    replies["a.test"] = b"HTTP/1.1 301 Moved\r\nLocation: http://b.test/x\r\n\r\n"
    replies["b.test"] = b"HTTP/1.1 404 Not Found\r\nServer: demo\r\n\r\nnothing here"
    assert Network().page("http://a.test/") == {
        "status_code": 404,
        "headers": [("Server", "demo")],
        "history": [("http://a.test/", 301)],
        "final_url": "http://b.test/x",
        "body": "nothing here",
    }


@pytest.mark.parametrize("before_title", [0, 90, 96, 1000])
def test_truncated_page_preserves_status_length_and_title(
    spark, replies, monkeypatch, before_title
):
    monkeypatch.setattr(network, "MAX_REPLY_BYTES", 100)
    page = "x" * before_title + "<title>Sign in</title>" + "é" * 2000
    replies["a.test"] = b"HTTP/1.1 200 OK\r\n\r\n" + page.encode()
    probe = Network().page("http://a.test/") | {
        "domain_name": "a.test",
        "observed_at": NOW,
        "protocol": "https",
    }
    assert len(probe["body"]) < 200
    monkeypatch.undo()
    summary_df = get_latest_responses(table(spark, "http_probes", [probe]))
    assert to_sorted_tuples(summary_df, "status_code", "content_length", "title") == [
        (200, len(page), "Sign in")
    ]


@pytest.mark.parametrize("url", ["http://inside.test/", "http://a.test/"])
def test_probes_block_private_addresses(replies, url):
    replies["a.test"] = b"HTTP/1.1 302 Found\r\nLocation: http://inside.test/\r\n\r\n"
    with pytest.raises(PermissionError):
        Network().page(url)
