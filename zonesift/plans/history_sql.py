"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.history`."""

from zonesift.plans.detection_sql import HIGH_RISK_PAIRS
from zonesift.plans.shared_sql import (
    PARTITION_DATE,
    NAMED_RECORDS,
    ROW_NAMES,
    canonical_name_sql,
)

PRESENCE_CHANGES = f"""
SELECT domain, day,
       CASE WHEN day = min(if(live, day, NULL)) OVER (PARTITION BY domain) THEN 'new'
            WHEN live <> lag(live) OVER by_day THEN if(live, 'returned', 'dropped') END AS change,
       lag(day) OVER by_day AS previous_day
FROM (SELECT domain, day, min(status_code) = 0 AS live FROM ({NAMED_RECORDS})
      WHERE day IS NOT NULL AND status_code IN (0, 3) GROUP BY domain, day)
WINDOW by_day AS (PARTITION BY domain ORDER BY day) QUALIFY change IS NOT NULL
"""

NAME_SERVER_VERSIONS = f"""
WITH days AS (
    SELECT domain, day, list_sort(list(DISTINCT {canonical_name_sql("ns_address")})) AS name_servers FROM ({NAMED_RECORDS})
    WHERE query_type = 'NS' AND day IS NOT NULL AND {canonical_name_sql("ns_address")} IS NOT NULL GROUP BY domain, day),
starts AS (FROM days QUALIFY name_servers IS DISTINCT FROM lag(name_servers) OVER (PARTITION BY domain ORDER BY day)),
versions AS (
    SELECT domain, (row_number() OVER by_day)::INT AS version_no, name_servers, day AS valid_from,
           lead(day) OVER by_day AS valid_to FROM starts WINDOW by_day AS (PARTITION BY domain ORDER BY day))
SELECT *, (SELECT count(*) FROM days d WHERE d.domain = v.domain AND day >= valid_from
           AND (valid_to IS NULL OR day < valid_to)) AS days_observed
FROM versions v
"""

FIRST_DAY_ALERTS = f"""
SELECT * FROM ({HIGH_RISK_PAIRS})
JOIN (SELECT suspect, min(folder_date) AS alert_date
      FROM (SELECT unnest({ROW_NAMES}) AS suspect, {PARTITION_DATE} AS folder_date FROM dns_records)
      WHERE folder_date IS NOT NULL GROUP BY suspect) USING (suspect)
"""

INVENTORY = f"""
SELECT domain, epoch_ms(min(timestamp_ms)) AS first_seen, epoch_ms(max(timestamp_ms)) AS last_seen,
       count(DISTINCT {PARTITION_DATE}) AS days_seen, count(DISTINCT (file_url, row_no)) AS record_count
FROM ({NAMED_RECORDS}) WHERE {PARTITION_DATE} IS NOT NULL GROUP BY domain
"""

RECORD_HISTORY = f"""
SELECT {canonical_name_sql("response_name")} AS owner_name, response_type,
       CASE response_type WHEN 'A' THEN ip4_address WHEN 'AAAA' THEN ip6_address
            WHEN 'CNAME' THEN {canonical_name_sql("cname_name")} WHEN 'MX' THEN {canonical_name_sql("mx_address")}
            WHEN 'NS' THEN {canonical_name_sql("ns_address")} END AS record_value,
       epoch_ms(min(timestamp_ms)) AS first_seen, epoch_ms(max(timestamp_ms)) AS last_seen,
       count(DISTINCT (file_url, row_no)) AS sightings
FROM dns_records WHERE owner_name IS NOT NULL AND record_value <> '' AND {PARTITION_DATE} IS NOT NULL GROUP BY ALL
"""

NEW_REGISTRATIONS = f"""
SELECT feed_date, domain, lookup_id, registrar, age_days,
       feed_date = min(feed_date) OVER (PARTITION BY domain) AS is_first
FROM (SELECT *, floor((epoch(feed_date + 1) - epoch(creation_date[1])) / 86400)::INT AS age_days
      FROM (SELECT DISTINCT observed_at::DATE AS feed_date FROM whois_lookups)
      JOIN (SELECT {canonical_name_sql("domain_name")} AS domain, * FROM whois_lookups) ON observed_at::DATE <= feed_date
      QUALIFY row_number() OVER (PARTITION BY feed_date, domain ORDER BY observed_at DESC, lookup_id DESC) = 1)
WHERE domain IS NOT NULL AND error_text IS NULL AND age_days < 30
"""
