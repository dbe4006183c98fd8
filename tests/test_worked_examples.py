"""Query tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyarrow import parquet

from tests.odd_rows import NOW
from tests.support import TABLE_SCHEMAS, arrow_table
from zonesift.plans import (
    audits,
    estimates,
    history,
    hosting,
    infrastructure,
    portfolio,
    reports,
    scans,
    storage,
)

DAY_MS = 86_400_000
LISTS = {
    "config_lists": [("domains", "portal.test"), ("keywords", "login")],
    "suffix_rules": [("test", "exact"), ("xa", "exact")],
    "char_pairs": [("confusable", "l", "1"), ("keyboard", "a", "s")],
}
PHISHING_RULES = ["combo_squatting", "subdomain_impersonation", "brand_impersonation"]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns sorted tuples. Omitted tables use their rows in ``LISTS`` or are empty."""

    def run_query(
        query, columns: str = "", options: dict | None = None, **rows_by_table
    ) -> list[tuple]:
        for name in TABLE_SCHEMAS:
            parquet.write_table(
                arrow_table(name, (LISTS | rows_by_table).get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        result_df = query(spark, str(tmp_path), **(options or {})).select(
            columns.split() or "*"
        )
        return sorted(
            (tuple(row.values()) for row in result_df.toArrow().to_pylist()), key=repr
        )

    return run_query


def asked(name: str | None, **columns) -> dict:
    return {"file_url": "f", "row_no": 0, "query_name": name} | columns


def make_observation(name: str, observation_id: int = 1, **columns) -> dict:
    ids = dict.fromkeys(["lookup_id", "probe_id", "verdict_id"], observation_id)
    return {"domain_name": name, "observed_at": NOW} | ids | columns


def millis_to_datetime(millis: int) -> datetime:
    return datetime.fromtimestamp(millis / 1000, timezone.utc)


def day(epoch_day: int) -> date:
    return millis_to_datetime(epoch_day * DAY_MS).date()


def creation_dates_for_age(age_days: float) -> list[datetime]:
    return [NOW - timedelta(days=age_days)]


def test_batch_domain_counts(run):
    records = [asked("a.test.", row_no=2 * i) for i in range(1000)]
    records += [
        asked("a.test", row_no=5000, cname_name="a.test.", mx_address="")
    ] * 2 + [asked(None, file_url="g")]
    assert run(storage.batch_domain_counts, dns_records=records) == [
        ("f", 1, 1000, 1, 1),
        ("f", 2, 1, 3, 3),
        ("g", 1, 1, 0, 0),
    ]


def test_listing_store_audit(run):
    paths = ["/archive/dns/zones", "/source=a", "/year=1", "/month=1", "/day=1"]
    links = [*([path] for path in paths[1:]), ["/1/z.parquet", "/y.parquet"]]
    anchors = [
        "".join(f'<a href="{href}">{href[1:]}</a>' for href in hrefs) for hrefs in links
    ]
    pages = [
        (f"http://h{path}", NOW, 200, f'<table id="index_table">{anchor_html}</table>')
        for path, anchor_html in zip(paths, anchors)
    ]
    records = [asked("a", file_url="http://h/1/z.parquet")] * 3 + [
        asked("a", file_url="http://h/2/z.parquet")
    ]
    assert run(storage.listing_store_audit, index_pages=pages, dns_records=records) == [
        ("http://h/1/z.parquet", "stored", 1, 2, True),
        ("http://h/2/z.parquet", "unlisted", 1, 0, True),
        ("http://h/y.parquet", "pending", 0, 0, False),
    ]


def test_brand_exposure_totals_are_distinct_counts(run):
    rows = run(
        scans.brand_exposure_rollup,
        dns_records=map(asked, ["portal-login.test", "portal.xa", "zzz.xa"]),
    )
    assert len(rows) == 10
    assert {
        ("all", None, None, 2, 1, 10),
        ("target", "portal.test", None, 2, 1, 10),
        ("pattern", None, "combo_squatting", 2, 1, 10),
        ("target_pattern", "portal.test", "typosquatting", 1, 0, 6),
    } <= set(rows)


def test_score_threshold_quality(run):
    verdicts = [
        make_observation("portal-login.test", 1, is_phishing=False),
        make_observation("PORTAL-login.test.", 2, is_phishing=True),
        make_observation("portal-login.test", 3),
        make_observation("portal.xa", 4, is_phishing=False),
        make_observation("zzz.xa", 5, is_phishing=True),
    ]
    metrics_by_threshold = {
        row[0]: row[1:]
        for row in run(scans.score_threshold_quality, domain_verdicts=verdicts)
    }
    assert sorted(metrics_by_threshold) == list(range(1, 18))
    assert metrics_by_threshold[1] == metrics_by_threshold[6] == (1, 1, 1, 0.5, 0.5)
    assert metrics_by_threshold[7] == metrics_by_threshold[10] == (1, 0, 1, 1.0, 0.5)
    assert metrics_by_threshold[11] == (0, 0, 2, None, 0.0)


def test_fresh_lookalike_triage(run):
    records = [
        asked("Portal-login.test.", ip6_address="::1", mx_address="."),
        asked("login-portal.test"),
    ]
    lookups = [
        make_observation(
            "portal-login.test", 1, creation_date=creation_dates_for_age(29.9)
        ),
        make_observation(
            "login-portal.test", 2, creation_date=creation_dates_for_age(30)
        ),
    ]
    tables = {"dns_records": records, "whois_lookups": lookups}
    assert run(scans.fresh_lookalike_triage, **tables) == [
        ("portal-login.test", "portal.test", 10, None, 29, True, False, False)
    ]
    assert (
        run(
            scans.fresh_lookalike_triage,
            options={"now": NOW + timedelta(days=1)},
            **tables,
        )
        == []
    )


def test_certificate_name_lookalikes(run):
    probes = [
        *[
            make_observation(
                "a",
                1,
                san=[("DNS", "*.Portal-login.test."), ("DNS", "portal-login.test")],
            )
        ]
        * 2,
        make_observation(
            "b",
            2,
            san=[
                ("DNS", "portal-login.test"),
                ("IP Address", "login-portal.test"),
                ("DNS", "portal.xa"),
            ],
        ),
        make_observation(
            "c", 3, san=[("DNS", "portal-login.test")], error_text="refused"
        ),
    ]
    assert run(scans.certificate_name_lookalikes, tls_probes=probes) == [
        ("portal.test", "portal-login.test", PHISHING_RULES, 10, 2, False)
    ]


def test_tls_certificates(run):
    issuer = [
        [("commonName", "old")],
        [("O", "org"), ("C", "XA")],
        [],
        None,
        [("commonName", "new")],
        [("L", None)],
    ]
    probes = [
        make_observation("a.test", 1, error_text="refused"),
        make_observation(
            "A.test.", 2, issuer=issuer, san=[("IP Address", "9"), ("DNS", "1")]
        ),
        make_observation("b.test", 3, issuer=issuer, error_text="expired"),
    ]
    columns = "domain subject_pairs issuer_pairs issuer_name alt_names tls_error"
    assert run(reports.tls_certificates, columns, tls_probes=probes) == [
        ("a.test", [], ["O=org", "commonName=new"], "new", ["9", "1"], None),
        ("b.test", None, None, None, None, "expired"),
    ]


def test_reverse_dns_confirmation(run):
    records = [
        asked("4.3.2.1.IN-ADDR.arpa.", ptr_name=name)
        for name in ("A.test.", "b.test", "c.test", ".")
    ]
    records += [
        asked("a.test", ip4_address="1.2.3.4"),
        asked("b.test", ip4_address="1.2.3.04"),
        asked("c.test"),
    ]
    assert run(hosting.reverse_dns_confirmation, dns_records=records) == [
        ("1.2.3.4", "a.test", "confirmed"),
        ("1.2.3.4", "b.test", "mismatch"),
        ("1.2.3.4", "c.test", "unmeasured"),
    ]


def test_connected_domains(run):
    records = [
        asked("A.test.", ip4_address="x", ip6_address="::1", timestamp_ms=2000),
        asked("a.test", ip4_address="x", timestamp_ms=1000),
        asked("b.test", ip4_address="x", ip6_address=""),
        asked(".", ip4_address="x"),
    ]
    assert run(hosting.connected_domains, dns_records=records) == [
        ("::1", "a.test", millis_to_datetime(2000), millis_to_datetime(2000), 1),
        ("x", "a.test", millis_to_datetime(1000), millis_to_datetime(2000), 2),
        ("x", "b.test", None, None, 2),
    ]


def test_hosting_geography(run):
    fields = ("range_id", "range_start", "range_end", "country_code", "asn")
    ranges = [
        dict(zip(fields, row))
        for row in [(1, 0, 9, "W", "AS1"), (3, 1, 2, "T", "AS3"), (2, 2, 3, "N", None)]
    ]
    records = [
        asked("a.test", ip4_address=ip)
        for ip in ("0.0.0.2", "0.0.0.9", "0.0.0.10", "0.0.0.01")
    ]
    assert run(hosting.hosting_geography, dns_records=records, geo_ranges=ranges) == [
        ("all", None, None, 3, 1),
        *(("country", code, None, 1, 1) for code in ("N", "W", "unknown")),
        *(
            ("network", *country_and_asn, 1, 1)
            for country_and_asn in [
                ("N", "unknown"),
                ("W", "AS1"),
                ("unknown", "unknown"),
            ]
        ),
    ]


def test_network_abuse_share(run):
    domain_asns = [
        ("Portal-login.test.", "1"),
        ("portal-login.test", "2"),
        ("portal.xa", "1"),
        ("portal.xa", None),
    ]
    records = [asked(name, asn=asn) for name, asn in domain_asns * 2]
    assert run(hosting.network_abuse_share, dns_records=records) == [
        ("1", 2, 1, 0.5),
        ("2", 1, 1, 1.0),
    ]


def test_address_churn(run):
    observations = [
        ("x", 0, -5),
        ("y", DAY_MS - 1, 60),
        ("y", DAY_MS, 0),
        ("x", DAY_MS, 9),
        ("x", 5 * DAY_MS, 9),
        ("z", None, 9),
    ]
    records = [
        asked("a.test", ip4_address=ip, timestamp_ms=ts, response_ttl=ttl, asn="1")
        for ip, ts, ttl in observations
    ]
    records += [asked("b.test", ip4_address=ip, timestamp_ms=0) for ip in ("x", "")]
    columns = (
        "domain address_count network_count country_count min_ttl days_seen change_days"
    )
    assert run(hosting.address_churn, columns, dns_records=records) == [
        ("a.test", 2, 1, 0, 0, 3, 1)
    ]


def test_risk_propagation(run):
    resolutions = [
        ("bad", "x", "p"),
        ("near", "x", "p"),
        ("far", "y", "p"),
        ("far", "x", None),
    ]
    records = [
        asked(name, ip4_address=ip, ip_prefix=prefix)
        for name, ip, prefix in resolutions
    ]
    # Each of the ten iterations updates the neighbour's risk r to 0.85 * (1 + r) / 2.
    expected_risk = pytest.approx(sum(0.425**step for step in range(1, 11)), rel=1e-9)
    verdicts = [make_observation("bad", is_phishing=True)]
    assert run(
        infrastructure.risk_propagation, dns_records=records, domain_verdicts=verdicts
    ) == [
        ("bad", True, 1.0),
        ("far", False, 0.0),
        ("near", False, expected_risk),
    ]


def test_daily_domain_changes(run):
    statuses = [(0, 3), (1, 0), (1, 3), (2, 2), (3, 3), (4, 3), (5, 0), (6, 0)]
    records = [
        asked("a.test", timestamp_ms=epoch_day * DAY_MS, status_code=code)
        for epoch_day, code in statuses
    ]
    assert run(
        history.daily_domain_changes,
        dns_records=[*records, asked("b.test", status_code=0)],
    ) == [
        ("a.test", day(1), "new", day(0)),
        ("a.test", day(3), "dropped", day(1)),
        ("a.test", day(5), "returned", day(4)),
    ]


def test_name_server_history(run):
    servers = [
        (0, "N2."),
        (0, "n1"),
        (3, "n1"),
        (3, "n2"),
        (4, "n1"),
        (5, "."),
        (6, "n2"),
        (6, "n1"),
    ]
    records = [
        asked("a", query_type="NS", timestamp_ms=epoch_day * DAY_MS, ns_address=name)
        for epoch_day, name in servers
    ]
    assert run(history.name_server_history, dns_records=records) == [
        ("a", 1, ["n1", "n2"], day(0), day(4), 2),
        ("a", 2, ["n1"], day(4), day(6), 1),
        ("a", 3, ["n1", "n2"], day(6), None, 1),
    ]


def test_record_history_merge(run):
    answer = {
        "response_name": "A.test.",
        "response_type": "MX",
        "mx_address": "Mail.test.",
        "ip4_address": "unused",
    }
    observations = [("01", 5000), ("01", 5000), ("02", 1000), ("32", 9000)]
    records = [
        asked(
            "q",
            file_url=f"h/year=2025/month=01/day={partition_day}/f",
            timestamp_ms=ts,
            **answer,
        )
        for partition_day, ts in observations
    ]
    assert run(history.record_history_merge, dns_records=records) == [
        (
            "a.test",
            "MX",
            "mail.test",
            millis_to_datetime(1000),
            millis_to_datetime(5000),
            2,
        )
    ]


def test_newly_registered_feed(run):
    previous_evening = NOW - timedelta(hours=1)
    lookups = [
        make_observation(
            "ageing",
            1,
            observed_at=previous_evening,
            creation_date=creation_dates_for_age(29),
        ),
        make_observation(
            "young",
            2,
            observed_at=previous_evening,
            creation_date=creation_dates_for_age(-0.5),
        ),
        make_observation(
            "failing",
            3,
            observed_at=previous_evening,
            creation_date=creation_dates_for_age(1),
        ),
        make_observation(
            "failing",
            4,
            creation_date=creation_dates_for_age(1),
            error_text="timed out",
        ),
    ]
    assert run(
        history.newly_registered_feed,
        "domain feed_date age_days is_first",
        whois_lookups=lookups,
    ) == [
        ("ageing", date(2025, 1, 4), 29, True),
        ("failing", date(2025, 1, 4), 1, True),
        ("young", date(2025, 1, 4), -1, True),
        ("young", date(2025, 1, 5), 0, False),
    ]


def test_approx_domain_counts_returns_total_without_dated_rows(run):
    assert run(estimates.approx_domain_counts, dns_records=[asked("a.test")]) == [
        ("all", None, None, 0)
    ]


def test_portfolio_typosquats(run):
    portfolio_rows = [
        (1, "www.Cat.test."),
        (1, "cta.test"),
        (2, "abcdefghij.test"),
        (2, "klmno.test"),
        (3, None),
    ]
    names = [
        "cat.xa",
        "cst.test",
        "cut.test",
        "cta.test",
        "zbcdefghij.test",
        "zbcdefghiz.test",
        "klmnz.test",
    ]
    columns = "protected suspect edit_distance same_owner"
    assert run(
        portfolio.portfolio_typosquats,
        columns,
        brand_portfolio=portfolio_rows,
        dns_records=map(asked, names),
    ) == [
        ("abcdefghij.test", "zbcdefghij.test", 1, False),
        ("cat.test", "cat.xa", 0, False),
        ("cat.test", "cst.test", 1, False),
        ("cat.test", "cta.test", 2, True),
        ("cta.test", "cat.xa", 2, False),
    ]


def test_portfolio_combo_squats(run):
    names = [
        "catlogin.test",
        "cat-x.test",
        "scatter.z.test",
        "cat.cat.test",
        "cat-x_y-login.xa",
        "cats.test",
    ]
    assert run(
        portfolio.portfolio_combo_squats,
        brand_portfolio=[(1, "cat.test")],
        dns_records=map(asked, names),
    ) == [
        ("cat.test", "cat-x.test", False, False, True),
        ("cat.test", "cat-x_y-login.xa", False, False, True),
        ("cat.test", "catlogin.test", True, False, False),
        ("cat.test", "scatter.z.test", False, True, False),
    ]


def test_domain_typo_candidates(run):
    records = [asked("www.AL.test.", status_code=0), asked("ll.test", status_code=3)]
    rows = run(
        portfolio.domain_typo_candidates,
        brand_portfolio=[(1, "all.test"), (1, "x.test")],
        dns_records=records,
    )
    assert [row[1:] for row in rows] == [
        ("a1l.test", ["confusable"], False),
        ("al.test", ["omission"], True),
        ("al1.test", ["confusable"], False),
        ("lal.test", ["swap"], False),
        ("ll.test", ["omission"], False),
        ("sll.test", ["keyboard"], False),
    ]


def test_similar_portfolio_names(run):
    portfolio_rows = [(1, "abcdef.test"), (1, "ab.test")]
    names = ["abcdex.test", "abcdxy.test", "abcdef.xa", "ab.xa"]
    assert run(
        portfolio.approx_similar_portfolio_names,
        brand_portfolio=portfolio_rows,
        dns_records=map(asked, names),
    ) == [("abcdef", "abcdex", 0.6)]


def test_typo_families(run):
    names = [
        "cat.test",
        "CAT.xa",
        "act.test",
        "cut.test",
        "cuts.test",
        "dog.test",
        "cot.unknown",
    ]
    assert run(portfolio.typo_families, dns_records=map(asked, names)) == [
        ("act", "act", 4, 1, 1),
        ("cat", "act", 4, 2, 2),
        ("cut", "act", 4, 2, 1),
        ("cuts", "act", 4, 1, 1),
    ]


def test_portfolio_weak_spots(run, either_join):
    rows = run(
        portfolio.portfolio_weak_spots,
        "owner_id domain registration_days_left certificate_days_left warnings",
        brand_portfolio=[(1, "www.a.test"), (2, "b.test")],
        whois_lookups=[
            make_observation("a.test", expiration_date=NOW + timedelta(days=30))
        ],
        tls_probes=[make_observation("a.test", not_after="Feb  3 23:59:59 2025 GMT")],
        dns_records=[
            asked("a.test", query_type="MX"),
            asked("_dmarc.a.test", txt_text="v=DMARC1"),
        ],
    )
    assert rows == [
        (1, "a.test", 30, 29, ["certificate_expiring", "no_spf"]),
        (2, "b.test", None, None, []),
    ]


def test_certificate_audit(run):
    wildcard_cert = {"san": [("DNS", "*.B.test")], "serial_number": "1"}
    probes = [
        make_observation(
            "a.b.test", 1, not_after="Jan  5 00:00:00 2025 GMT", **wildcard_cert
        ),
        make_observation(
            "a.a.b.test", 2, not_after="Jan 4 23:59:59 2025 GMT", **wildcard_cert
        ),
        make_observation("c.test", 3, not_after="Feb 30 00:00:00 2025 GMT"),
        make_observation("d.test", 4, error_text="refused", **wildcard_cert),
    ]
    assert run(audits.certificate_audit, tls_probes=probes) == [
        ("a.a.b.test", NOW - timedelta(seconds=1), True, False, 2),
        ("a.b.test", NOW, False, True, 2),
        ("c.test", None, None, False, None),
    ]


def test_cross_domain_redirects(run):
    final_urls = {
        "a.test": "https://u@x:1@WWW.z.test.:8080/p@q",
        "b.test": "http://z.test?x",
        "m.z.test": "http://z.test",
    }
    probes = [
        make_observation(name, protocol="https", history=[("u", 301)], final_url=url)
        for name, url in final_urls.items()
    ]
    probes.append(
        make_observation(
            "c.test", protocol="https", history=[], final_url="http://z.test"
        )
    )
    assert run(audits.cross_domain_redirects, http_probes=probes) == [
        ("a.test", "www.z.test", "z.test", 1, 2),
        ("b.test", "z.test", "z.test", 1, 2),
    ]


def test_brand_in_page_title(run):
    titles = {
        "a.test": "MyPORTALs",
        "portal.xa": "portal",
        "www.portal.test": "portal",
        "b.test": "port&#97;l",
    }
    probes = [
        make_observation(name, protocol="https", body=f"<title>{title}</title> portal")
        for name, title in titles.items()
    ]
    assert run(audits.brand_in_page_title, http_probes=probes) == [
        ("a.test", "portal", "MyPORTALs", False),
        ("portal.xa", "portal", "portal", True),
    ]


def test_registrar_abuse_share(run):
    lookups = [
        make_observation(
            "a", 1, registrar=" Names ", creation_date=creation_dates_for_age(29)
        ),
        make_observation(
            "b", 2, registrar="names", creation_date=creation_dates_for_age(30)
        ),
        make_observation("c", 3, registrar=" "),
        make_observation("d", 4, registrar="names", error_text="timed out"),
    ]
    verdicts = [
        make_observation("A.", 1, is_phishing=True),
        make_observation("b", 2, is_phishing=False),
        make_observation("c", 3),
    ]
    assert run(
        audits.registrar_abuse_share, whois_lookups=lookups, domain_verdicts=verdicts
    ) == [
        ("names", 2, 1, 2, 1, 0.5, 29.5),
        ("unknown", 1, 0, 0, 0, None, None),
    ]


def test_name_server_abuse_share(run):
    delegations = [("a", "N1."), ("a", "n1"), ("b", "n1"), ("b", "n2"), ("b", ".")]
    records = [
        asked(name, query_type="NS", ns_address=server) for name, server in delegations
    ]
    assert run(
        audits.name_server_abuse_share,
        dns_records=records,
        domain_verdicts=[make_observation("a", is_phishing=True)],
    ) == [
        ("n1", 2, 1, 1, 1.0),
        ("n2", 1, 0, 0, None),
    ]


def test_dangling_targets(run):
    records = [
        asked("dead", status_code=3),
        asked("back", status_code=3),
        asked("back", status_code=0),
    ]
    records += [
        asked(
            "q",
            response_name="A.",
            cname_name="DEAD.",
            mx_address="back",
            ns_address="unasked",
            timestamp_ms=ts,
        )
        for ts in (1000, 2000)
    ]
    records.append(asked("q", response_name="b", ns_address="dead"))
    assert run(
        audits.dangling_targets, "owner_name role target last_seen", dns_records=records
    ) == [
        ("a", "cname", "dead", millis_to_datetime(2000)),
        ("b", "ns", "dead", None),
    ]


def test_whois_name_server_mismatch(run):
    observed_servers = [
        ("a", "old", DAY_MS - 1),
        ("a", "both", DAY_MS),
        ("a", "new", DAY_MS + 1),
        ("b", "n", 0),
        ("c", "n", 0),
    ]
    records = [
        asked(name, query_type="NS", ns_address=server, timestamp_ms=ts)
        for name, server, ts in observed_servers
    ]
    whois_servers = {"a": ["BOTH.", "old", None], "b": ["N."], "c": []}
    lookups = [
        make_observation(name, name_servers=servers)
        for name, servers in whois_servers.items()
    ]
    assert run(
        audits.whois_name_server_mismatch, dns_records=records, whois_lookups=lookups
    ) == [("a", ["old"], ["new"], 1)]


def test_mail_policy_profile(run):
    mx_records = [("a", "M2.", 5), ("a", "m1", 5), ("a", "m0", None), ("b", ".", 0)]
    txt_records = [
        ("a", '"V=SPF1" -all'),
        ("b", "v=spf10"),
        ("_dmarc.b", "v=DMARC1;"),
        ("c", "v=spf1"),
    ]
    records = [
        asked(name, query_type="MX", mx_address=host, mx_preference=preference)
        for name, host, preference in mx_records
    ]
    records += [asked(name, txt_text=text) for name, text in txt_records]
    assert run(audits.mail_policy_profile, dns_records=records) == [
        ("a", 3, "m1", True, False),
        ("b", 0, None, False, True),
    ]


def test_dnssec_adoption(run):
    records = [
        asked(
            "a.test",
            response_type="DNSKEY",
            rrsig_signature_expiration=1,
            timestamp_ms=1000,
        ),
        asked("A.test.", response_type="DS"),
        asked(
            "b.test",
            response_type="DS",
            rrsig_signature_expiration=1,
            timestamp_ms=1001,
        ),
        asked("www.c.test", response_type="DS"),
    ]
    assert run(audits.dnssec_adoption, dns_records=records) == [
        ("test", 2, 1, 2, 1, 1, 0.5)
    ]
