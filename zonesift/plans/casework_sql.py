"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.casework`."""

from zonesift.plans.detection_sql import FOUND_NAMES, WATCHED_NAMES, scored_pairs
from zonesift.plans.history_sql import FIRST_DAY_ALERTS, PRESENCE_CHANGES
from zonesift.plans.reports_sql import CURRENT_REGISTRATIONS
from zonesift.plans.shared_sql import LATEST_VERDICTS, canonical_name_sql

_LOG_ROWS = " UNION ALL ".join(
    f"SELECT {canonical_name_sql('domain_name')}, '{source}', observed_at::TIMESTAMP, error_text IS NULL FROM {table}"
    for source, table in (
        ("whois", "whois_lookups"),
        ("tls", "tls_probes"),
        ("http", "http_probes"),
    )
)

DUE_LOOKUPS = f"""
WITH names AS (
    SELECT DISTINCT {canonical_name_sql("target")} AS domain, unnest(['dns', 'whois', 'tls', 'http']) AS source
    FROM ({scored_pairs(FOUND_NAMES, WATCHED_NAMES)}) WHERE similarity_score >= 8),
attempts AS (
    SELECT domain, source, instant,
           max(if(bool_or(succeeded), instant, NULL)) OVER (PARTITION BY domain, source) AS last_success
    FROM (SELECT {canonical_name_sql("query_name")} AS domain, 'dns' AS source, epoch_ms(timestamp_ms) AS instant,
                 status_code IN (0, 3) AS succeeded FROM dns_records
          UNION ALL {_LOG_ROWS})
    WHERE instant < '2025-01-05' GROUP BY domain, source, instant)
SELECT *, CASE WHEN last_attempt IS NULL THEN 'never' WHEN failures > 0 THEN 'failed'
               WHEN last_attempt < '2025-01-02' THEN 'stale' END AS reason
FROM (SELECT domain, source, max(instant) AS last_attempt, last_success,
             count(instant) FILTER (last_success IS NULL OR instant > last_success) AS failures
      FROM names LEFT JOIN attempts USING (domain, source) GROUP BY domain, source, last_success)
WHERE domain IS NOT NULL AND reason IS NOT NULL
"""

CASE_TIMELINES = f"""
SELECT domain, created_at::DATE AS registered_day, live_day, alert_day, confirmed_day, down_day,
       (confirmed_day - alert_day)::INT AS lead_days, (down_day - live_day)::INT AS lifetime_days
FROM ({LATEST_VERDICTS})
JOIN (SELECT {canonical_name_sql("domain_name")} AS domain, min(observed_at)::DATE AS confirmed_day
      FROM domain_verdicts WHERE is_phishing GROUP BY ALL) USING (domain)
LEFT JOIN ({CURRENT_REGISTRATIONS}) USING (domain)
LEFT JOIN (SELECT domain, min(day) FILTER (change = 'new') AS live_day,
                  if(arg_max(change, day) = 'dropped', max(day), NULL) AS down_day
           FROM ({PRESENCE_CHANGES}) GROUP BY domain) USING (domain)
LEFT JOIN (SELECT {canonical_name_sql("suspect")} AS domain, min(alert_date) AS alert_day
           FROM ({FIRST_DAY_ALERTS}) GROUP BY ALL) USING (domain)
WHERE is_phishing
"""
