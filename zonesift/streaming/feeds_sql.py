"""DuckDB SQL equivalents of the :mod:`zonesift.streaming.feeds` queries that have no batch counterpart."""

from zonesift.plans.shared_sql import canonical_name_sql, latest_per_domain_sql

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start, query_type, count(*) AS record_count,
       count(*) FILTER (status_code = 3) AS no_such_name, count(*) - count(*) FILTER (status_code IN (0, 3)) AS failed
FROM dns_records WHERE timestamp_ms IS NOT NULL AND query_type IS NOT NULL GROUP BY ALL
"""

LATEST_SUCCESSFUL_LOOKUPS = f"""
SELECT domain, lookup_id, observed_at, registrar, creation_date[1] AS created_at
FROM ({latest_per_domain_sql("whois_lookups", "lookup_id", "error_text IS NULL")})
"""

LIVE_NEW_DOMAINS = f"""
SELECT DISTINCT lookup_id, probe_id, {canonical_name_sql("l.domain_name")} AS domain,
       floor((epoch(l.observed_at) - epoch(creation_date[1])) / 86400)::INT AS age_days, protocol
FROM whois_lookups l JOIN http_probes p ON {canonical_name_sql("l.domain_name")} = {canonical_name_sql("p.domain_name")}
WHERE l.error_text IS NULL AND p.error_text IS NULL AND status_code = 200 AND age_days < 30
  AND abs(epoch(l.observed_at) - epoch(p.observed_at)) <= 86400
"""
