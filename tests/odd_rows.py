"""Synthetic edge-case rows for every input table. Many are intentionally malformed."""

from datetime import datetime, timedelta, timezone

NOW = datetime(2025, 1, 5, tzinfo=timezone.utc)
DAY_MS = 86_400_000
NOON_MS = int(datetime(2025, 1, 1, 12, tzinfo=timezone.utc).timestamp()) * 1000

NAMES = [
    *(
        None,
        "",
        ".",
        "..",
        "localhost",
        ".test",
        " lead.test.",
        "a..test",
        "x.test",
        "co.xa",
        "qz",
        "a.qz",
        "town.qz",
    ),
    *(
        "A.B.Town.QZ..",
        "b.a.qz",
        "MAINZUD.TEST",
        "mainzud.test.",
        "rnainzud.test",
        "mainzud_login.test",
        "-cav.test",
    ),
    *(
        "login--mainzud.xr",
        "mainzud.evil.test",
        "sign-on.xmainzudx.test",
        "my_help.mainzuds.test",
        "mainzud😀.test",
    ),
    *(
        "mаinzud.test",
        "xn--minzud-3nf.test",
        "xn--!!.test",
        "x" * 25 + ".test",
        "x" * 26 + ".test",
        "cva.test",
    ),
]
ADDRESSES = [
    *(
        "0.0.0.0",
        "255.255.255.255",
        "256.1.1.1",
        "10.0.0.0",
        "10.255.255.255",
        "11.0.0.0",
        "172.15.255.255",
    ),
    *(
        "172.16.0.0",
        "172.31.255.255",
        "172.32.0.0",
        "169.254.1.1",
        "1.2.3",
        "01.2.3.4",
        "08.1.1.1",
        "0x",
        "0X7F.1",
    ),
    *(
        "",
        " ",
        "1.2.3.4\n",
        "1.2.3.4.5",
        "1..2",
        "4294967295",
        "4294967296",
        "1.16777216",
        "١.2.3.4",
        "-1.2.3.4",
    ),
]
TEXTS = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "  padded  ",
    "NULL",
    "",
    "#é😀",
    '""',
]


def _make_dns_record(name: str, record_type: str, day: int = 0, **columns) -> dict:
    base_record = {
        "query_name": name,
        "query_type": record_type,
        "response_name": name,
        "response_type": record_type,
    }
    return (
        base_record
        | {"status_code": 0, "timestamp_ms": NOON_MS + day * DAY_MS}
        | columns
    )


def _make_a_record(name: str, ip: str, day: int = 0) -> dict:
    return _make_dns_record(
        name,
        "A",
        day,
        ip4_address=ip,
        ip_prefix="0.0.0.0/0",
        asn="64999",
        response_ttl=day - 1,
    )


_RECORDS = [
    {},
    *(_make_dns_record(name, "A", cname_name=name, ns_address=name) for name in NAMES),
    *(_make_a_record("many.test", ip) for ip in ADDRESSES),
    *(_make_dns_record("text.test", "TXT", txt_text=text) for text in TEXTS),
    *(
        _make_a_record("moves.test", f"9.9.9.{last_octet}", day)
        for day, last_octets in enumerate(["12", "12", "13", "12", "1"])
        for last_octet in last_octets
    ),
    *(
        _make_dns_record("blinks.test", "A", day, status_code=code)
        for day, code in enumerate([3, 0, 2, 3, 3, None, 0, 0])
    ),
    *(
        _make_dns_record("Moved.test.", "NS", day, ns_address=f"NS{server}.test.")
        for day, server in enumerate("aabba")
    ),
    _make_a_record(None, "9.9.9.9"),
    _make_dns_record("9.9.9.9.IN-ADDR.ARPA.", "PTR", ptr_name="Moves.test."),
    _make_dns_record("1.9.9.9.in-addr.arpa", "PTR", ptr_name="moves.test"),
    _make_dns_record("1.9.9.9.in-addr.arpa", "PTR", ptr_name="."),
    _make_dns_record("1.0.0.127.in-addr.arpa", "PTR", ptr_name="nowhere.test"),
    _make_dns_record("early.test", "A", timestamp_ms=-1),
    _make_dns_record("timeless.test", "CNAME", timestamp_ms=None, cname_name="b.test"),
    _make_dns_record(
        "timeless.test", "CNAME", timestamp_ms=None, cname_name="MOVES.test."
    ),
    _make_dns_record("mail.test", "MX", mx_address="."),
    _make_dns_record("mail.test", "MX", mx_address="a.test"),
    _make_dns_record("mail.test", "MX", mx_address="z.test", mx_preference=50),
    _make_dns_record("mail.test", "TXT", txt_text='"V=SPF1"'),
    _make_dns_record("_dmarc.mail.test", "TXT", txt_text='"v=DM""ARC1; p=none"'),
    _make_dns_record(
        "signed.test", "RRSIG", rrsig_signature_expiration=NOON_MS // 1000
    ),
    _make_dns_record(
        "stale.test",
        "RRSIG",
        rrsig_signature_expiration=NOON_MS // 1000,
        timestamp_ms=NOON_MS + 1,
    ),
    _make_dns_record("serial.test", "SOA", soa_serial=2**63 - 1),
    *(
        _make_dns_record("slow.test", "A", worker_id=99, rtt=rtt)
        for rtt in (float("nan"), float("inf"), -1.0, 0.0, 2.5)
    ),
]
_FILE_URLS = [
    "https://odd.example/files/source=test/year=2025/month=01/day=02/data-000.gz.parquet",
    "https://odd.example/files/source=odd/year=2025/month=02/day=30/no such [date].parquet",
    "no-folders",
]


def _make_observation(
    id_column: str, row_number: int, name: str | None, hours_ago: int = 1, **columns
) -> dict:
    return {
        id_column: -row_number,
        "domain_name": name,
        "observed_at": NOW - timedelta(hours=hours_ago),
    } | columns


def _make_whois_lookup(
    row_number: int, name: str | None, age: timedelta | None = None, **columns
) -> dict:
    return _make_observation("lookup_id", row_number, name, **columns) | {
        "creation_date": [] if age is None else [NOW - age, NOW]
    }


def _make_http_probe(row_number: int, name: str | None, **columns) -> dict:
    return _make_observation(
        "probe_id",
        row_number,
        name,
        **{"protocol": "https", "status_code": 200} | columns,
    )


EDGE_CASE_ROWS = {
    # Row numbers start negative and are non-contiguous, and every row is duplicated.
    "dns_records": [
        row | {"file_url": url, "row_no": 700 * index - 9000}
        for url, rows in zip(_FILE_URLS, (_RECORDS, _RECORDS[:12], _RECORDS[-12:]))
        for index, row in 2 * list(enumerate(rows))
    ],
    "whois_lookups": 2
    * [
        _make_whois_lookup(1, None),
        _make_whois_lookup(2, "."),
        _make_whois_lookup(
            3, "moves.test", timedelta(hours=-1), registrar="  Odd Names "
        ),
        _make_whois_lookup(4, "many.test", timedelta(days=30), registrar=""),
        _make_whois_lookup(
            5, "mainzud.evil.test.", timedelta(days=30, microseconds=-1000)
        ),
        _make_whois_lookup(
            6,
            "MOVED.test",
            name_servers=["nsa.test.", None, "", "NSC.test", "nsc.test"],
        ),
        _make_whois_lookup(
            7,
            "text.test",
            timedelta(days=1),
            registrar="ignored",
            error_text="timed out",
        ),
        _make_whois_lookup(
            8, "text.test", timedelta(days=1), registrar="same instant, smaller id"
        ),
    ],
    "tls_probes": 2
    * [
        _make_http_probe(
            1, "moves.test", not_after="Feb 30 01:28:20 2025 GMT", serial_number="01"
        ),
        _make_http_probe(
            2,
            "localhost",
            not_after="Jan  4 23:00:00 2025 GMT",
            serial_number="01",
            san=[("DNS", "*.localhost")],
        ),
        _make_http_probe(
            3,
            "x.test",
            not_after="Jan 4 22:59:59 2025 GMT",
            san=[None, ("DNS", None), ("DNS", "*.TEST.")],
        ),
        _make_http_probe(
            4,
            "many.test",
            issuer=[
                [("commonName", "a"), ("x", "y")],
                [],
                None,
                [None],
                [("commonName", "b")],
            ],
        ),
        _make_http_probe(
            5,
            "text.test",
            subject=[[("o", "a")], [("o", None)]],
            san=[("DNS", "*.login-mainzud.test")],
        ),
        _make_http_probe(6, "mail.test", serial_number="01", error_text=""),
    ],
    "http_probes": 2
    * [
        _make_http_probe(
            1,
            "moves.test",
            body="<title>one<title>two</title>",
            headers=[None, ("Server", "CloudFlare")],
        ),
        _make_http_probe(2, "moves.test", hours_ago=25, protocol="http"),
        _make_http_probe(3, "moves.test", hours_ago=26, protocol="http"),
        _make_http_probe(
            4, "many.test", error_text="refused", headers=[("via", "cloudflare")]
        ),
        _make_http_probe(
            5,
            "many.test",
            protocol="http",
            body="<title>" + "é😀 " * 30_000 + "MainZud",
        ),
        _make_http_probe(6, "text.test", protocol="HTTPS"),
        _make_http_probe(
            7,
            "x.test",
            history=[None, ("u", 301)],
            final_url="HTTP://a@b@WWW.Else.Test.:80?x=@y",
            body="<TITLE>a",
        ),
        _make_http_probe(
            8,
            "www.mainzud.example",
            body="<title>mainzud and cav</title>",
            headers=[("cloudflare", None)],
        ),
    ],
    "domain_verdicts": 2
    * [
        _make_observation("verdict_id", 1, "MOVES.test.", is_phishing=None),
        _make_observation("verdict_id", 2, "moves.test", is_phishing=True),
        _make_observation("verdict_id", 3, "moves.test", is_phishing=False),
        _make_observation("verdict_id", 4, "unheard-of.test", is_phishing=True),
        _make_observation("verdict_id", 5, "", is_phishing=True),
    ],
    "brand_portfolio": [
        (1, None),
        (1, ""),
        (1, "WWW.Mainzud.test."),
        (1, "mainzuds.test"),
        (2, "x.xr"),
        (2, "cav.test"),
    ],
    "config_lists": [
        ("domains", None),
        ("keywords", None),
        ("tlds", None),
        ("keywords", "it's ${odd}\\"),
        ("other", "x"),
    ],
    "geo_ranges": [
        {"range_id": -1, "range_start": -5, "range_end": 2**40, "country_code": "WW"},
        {
            "range_id": -2,
            "range_start": 0x09090900,
            "range_end": 0x09090902,
            "asn": "AS2",
        },
        {
            "range_id": -3,
            "range_start": 0x09090901,
            "range_end": 0x09090903,
            "asn": "AS3",
        },
        {
            "range_id": -4,
            "range_start": 0x09090909,
            "range_end": 0x09090908,
            "asn": "reversed",
        },
        {"range_id": -5, "range_start": None, "range_end": 1},
    ],
}
