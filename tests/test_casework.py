"""Tests for the lookup queue and case timelines, with hand-computed expected results."""

from datetime import date, datetime, timedelta, timezone

from tests.support import names, make_rule_tables, table, to_sorted_tuples
from zonesift.plans.casework import build_case_timelines, due_lookups
from zonesift.plans.reports import Evidence


def at(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=timezone.utc)


def make_measurements(spark, *rows: tuple[str, int, int | None]):
    schema = "file_url string, query_name string, timestamp_ms bigint, status_code int"
    url_template = "h/year=2025/month=01/day={:02}/f"
    return table(
        spark,
        schema,
        [
            (url_template.format(day), name, int(1000 * at(day).timestamp()), status)
            for name, day, status in rows
        ],
    )


def make_observations(spark, table_name: str, *rows: tuple[int, str | None]):
    return table(
        spark,
        table_name,
        [
            {"domain_name": "A.test.", "observed_at": at(day), "error_text": error}
            for day, error in rows
        ]
        * 2,
    )


def test_due_lookups_reports_reason_per_source(spark, either_join):
    evidence = Evidence(
        make_measurements(
            spark,
            ("a.test", 1, 2),
            ("a.test", 2, 3),
            ("a.test", 3, None),
            ("a.test", 8, 2),
            ("a.test", 8, 5),
        ),
        make_observations(spark, "whois_lookups", (5, "timed out"), (5, None)),
        make_observations(spark, "tls_probes", (6, None)),
        make_observations(spark, "http_probes", (9, None)),
    )
    due_df = due_lookups(
        names(spark, "a.test", "A.TEST", None), evidence, at(9), timedelta(days=3)
    )
    assert [
        tuple(row.values())[1:]
        for row in due_df.toArrow().sort_by("source").to_pylist()
    ] == [
        ("dns", "failed", at(8), at(2), 2),
        ("http", "never", None, None, 0),
        ("whois", "stale", at(5), at(5), 0),
    ]


def test_case_timeline_has_dates_only_for_events_that_occurred(spark):
    detected_domain = "porta1.com"
    missed_domain = "missed.com"
    verdict_rows = [
        (detected_domain, 4, True),
        (detected_domain, 5, False),
        (detected_domain, 6, True),
        (detected_domain, 7, None),
        (missed_domain, 1, True),
    ]
    verdict_rows += [
        ("unseen.com", 2, True),
        ("cleared.com", 1, True),
        ("cleared.com", 1, False),
    ]
    verdicts_df = table(
        spark,
        "domain_verdicts",
        [
            (i, name, at(day), verdict)
            for i, (name, day, verdict) in enumerate(verdict_rows)
        ],
    )
    measurement_rows = [
        ("PORTA1.com.", 2, 3),
        (detected_domain, 3, 0),
        (detected_domain, 8, 3),
        (f"www.{detected_domain}", 1, 0),
    ]
    records_df = make_measurements(
        spark,
        *measurement_rows,
        (missed_domain, 1, 0),
        (missed_domain, 2, 3),
        (missed_domain, 3, 0),
    )
    whois_row = {
        "lookup_id": 1,
        "domain_name": detected_domain,
        "observed_at": at(5),
        "creation_date": [at(1)],
    }
    whois_df = table(spark, "whois_lookups", [whois_row])
    rule_tables = make_rule_tables(spark, ["portal.com"])
    assert to_sorted_tuples(
        build_case_timelines(verdicts_df, records_df, whois_df, rule_tables)
    ) == [
        (
            missed_domain,
            None,
            date(2025, 1, 1),
            None,
            date(2025, 1, 1),
            None,
            None,
            None,
        ),
        (detected_domain, *(date(2025, 1, day) for day in (1, 3, 2, 4, 8)), 2, 5),
        ("unseen.com", None, None, None, date(2025, 1, 2), None, None, None),
    ]
