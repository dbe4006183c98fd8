"""DuckDB reference queries for :mod:`zonesift.plans.scans`."""

from zonesift.plans.detection_sql import (
    FOUND_NAMES,
    HIGH_RISK_PAIRS,
    SCORED_PAIRS,
    WATCHED_NAMES,
    name_flags,
    scored_pairs,
)
from zonesift.plans.reports_sql import (
    CURRENT_REGISTRATIONS,
    CURRENT_RESPONSES,
    DOMAIN_REPORTS,
)
from zonesift.plans.shared_sql import NAMED_RECORDS, LATEST_VERDICTS, canonical_name_sql


def _build_scan_sql(targets: str, suspects: str) -> str:
    return f"""
    SELECT domain,
           (suspicious_length::INT + 2 * suspicious_tld::INT + coalesce(sum(similarity_score), 0))::BIGINT AS score,
           score >= 3 AS is_suspicious,
           if(suspicious_length, ['suspicious_length'], []) || if(suspicious_tld, ['suspicious_tld'], [])
               AS detected_patterns,
           count(target) AS matched_targets, count(*) FILTER (similarity_score >= 8) AS high_risk_targets,
           coalesce(list(target ORDER BY target) FILTER (target IS NOT NULL), []) AS targets,
           coalesce(max(similarity_score), 0) AS best_pair_score
    FROM ({name_flags(suspects)}) LEFT JOIN ({scored_pairs(targets, suspects)}) ON suspect = domain
    GROUP BY domain, suspicious_length, suspicious_tld"""


WATCH_LIST_RESULTS = f"""
SELECT * EXCLUDE (targets, best_pair_score), (SELECT count(*) FROM ({FOUND_NAMES})) AS total_domains
FROM ({_build_scan_sql(FOUND_NAMES, WATCHED_NAMES)})
"""

FOUND_NAME_RESULTS = f"""
SELECT * EXCLUDE (matched_targets, high_risk_targets)
FROM ({_build_scan_sql(WATCHED_NAMES, f"SELECT DISTINCT rtrim(domain, '.') AS domain FROM ({FOUND_NAMES})")})
"""

HIGH_RISK_REPORTS = f"""
SELECT suspect AS watch_entry, target AS domain, patterns, similarity_score, ip_addresses, registrar, age_days,
       issuer_name, title, is_newly_registered, has_ssl, uses_cloudflare, suspicious_tld
FROM ({scored_pairs(FOUND_NAMES, WATCHED_NAMES)}) LEFT JOIN ({DOMAIN_REPORTS}) r ON r.domain = {canonical_name_sql("target")}
WHERE similarity_score >= 8
"""

TOP_LOOKALIKES = f"""
SELECT *, (row_number() OVER (PARTITION BY target ORDER BY similarity_score DESC, suspect))::INT AS rank,
       count(*) OVER (PARTITION BY target) AS candidates
FROM ({SCORED_PAIRS})
WHERE rtrim(lower(suspect), '.') <> rtrim(lower(target), '.')
  AND NOT ends_with(rtrim(lower(suspect), '.'), '.' || rtrim(lower(target), '.'))
QUALIFY rank <= 20
"""

EXPOSURE_BY_RULE = f"""
SELECT ['target_pattern', 'target', 'pattern', 'all'][grouping(target, pattern) + 1] AS level, target, pattern,
       count(DISTINCT suspect) AS suspect_count,
       count(DISTINCT suspect) FILTER (similarity_score >= 8) AS high_risk_count, max(similarity_score) AS max_score
FROM (SELECT *, unnest(patterns) AS pattern FROM ({SCORED_PAIRS})) GROUP BY CUBE (target, pattern) HAVING count(*) > 0
"""

THRESHOLD_METRICS = f"""
SELECT threshold::INT AS threshold, count(*) FILTER (is_phishing AND score >= threshold) AS true_positives,
       count(*) FILTER (NOT is_phishing AND score >= threshold) AS false_positives,
       count(*) FILTER (is_phishing AND score < threshold) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM generate_series(1, 17) t(threshold) LEFT JOIN (
    SELECT is_phishing, coalesce(max(similarity_score), 0) AS score
    FROM ({LATEST_VERDICTS}) LEFT JOIN ({scored_pairs(WATCHED_NAMES, LATEST_VERDICTS)}) ON suspect = domain
    GROUP BY domain, is_phishing
) ON true GROUP BY threshold
"""

NEWLY_REGISTERED_LOOKALIKES = f"""
SELECT domain, best_target, best_score, registrar, age_days,
       domain IN (SELECT domain FROM ({NAMED_RECORDS}) WHERE ip4_address <> '' OR ip6_address <> '') AS has_address,
       domain IN (SELECT domain FROM ({NAMED_RECORDS}) WHERE {canonical_name_sql("mx_address")} IS NOT NULL) AS has_mail,
       domain IN (SELECT domain FROM ({CURRENT_RESPONSES}) WHERE status_code = 200) AS serves_page
FROM (SELECT {canonical_name_sql("suspect")} AS domain, first(target ORDER BY similarity_score DESC, target) AS best_target,
             max(similarity_score) AS best_score FROM ({HIGH_RISK_PAIRS}) GROUP BY 1)
JOIN ({CURRENT_REGISTRATIONS}) USING (domain) WHERE is_newly_registered
"""

_CERTIFICATE_DOMAINS = rf"""
SELECT {canonical_name_sql(r"regexp_replace(name.val, '^\*\.', '')")} AS domain, count(DISTINCT probe_id) AS probe_count
FROM (SELECT probe_id, unnest(san) AS name FROM tls_probes WHERE error_text IS NULL)
WHERE name.kind = 'DNS' AND domain IS NOT NULL GROUP BY 1
"""

LOOKALIKES_WITH_CERTIFICATES = f"""
SELECT * EXCLUDE (domain), suspect IN (SELECT domain FROM ({NAMED_RECORDS})) AS in_dns
FROM ({scored_pairs(WATCHED_NAMES, _CERTIFICATE_DOMAINS)}) JOIN ({_CERTIFICATE_DOMAINS}) ON domain = suspect WHERE similarity_score >= 8
"""
