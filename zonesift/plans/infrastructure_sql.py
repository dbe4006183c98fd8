"""DuckDB SQL equivalents of the jobs in :mod:`zonesift.plans.infrastructure`."""

from zonesift.plans.shared_sql import NAMED_RECORDS, LATEST_VERDICTS, canonical_name_sql

_ROUTED = f"SELECT DISTINCT domain, ip4_address AS ip FROM ({NAMED_RECORDS}) WHERE ip NOT NULL AND ip_prefix NOT NULL"

PHISHING_NEIGHBOURS = f"""
WITH routed AS ({_ROUTED}), verdicts AS ({LATEST_VERDICTS})
SELECT v.domain, count(DISTINCT own.ip) AS address_count, count(DISTINCT other.domain) AS related_count,
       count(DISTINCT other.domain) FILTER (theirs.is_phishing) AS related_phishing,
       count(DISTINCT other.domain) FILTER (theirs.is_phishing IS NULL) AS related_unreviewed
FROM verdicts v LEFT JOIN routed own ON own.domain = v.domain
LEFT JOIN routed other ON other.ip = own.ip AND other.domain <> v.domain
LEFT JOIN verdicts theirs ON theirs.domain = other.domain
WHERE v.is_phishing GROUP BY v.domain
"""

ALIAS_RESOLUTIONS = f"""
WITH RECURSIVE links AS (
    SELECT alias, first(target ORDER BY timestamp_ms DESC NULLS LAST, target) AS target
    FROM (SELECT {canonical_name_sql("response_name")} AS alias, {canonical_name_sql("cname_name")} AS target, timestamp_ms
          FROM dns_records)
    WHERE alias IS NOT NULL AND target IS NOT NULL GROUP BY alias),
walks AS (
    SELECT alias, target AS name, [alias] AS passed FROM links
    UNION ALL SELECT w.alias, l.target, list_append(passed, name)
    FROM walks w JOIN links l ON l.alias = name WHERE NOT list_contains(passed, name)),
addresses AS (SELECT {canonical_name_sql("response_name")} AS name, list_sort(list(DISTINCT ip4_address)) AS ips
              FROM dns_records WHERE ip4_address IS NOT NULL GROUP BY 1)
SELECT alias, name AS final_name, len(passed)::INT AS hops, if(name IS NULL, NULL, coalesce(ips, [])) AS ip_addresses,
       name IS NULL AS is_loop
FROM links LEFT JOIN (FROM walks WHERE name NOT IN (SELECT alias FROM links)) USING (alias)
LEFT JOIN addresses USING (name)
"""

SHARED_ADDRESS_CLUSTERS = f"""
WITH RECURSIVE routed AS ({_ROUTED}),
bridges AS (SELECT DISTINCT a.ip AS a, b.ip AS b FROM routed a JOIN routed b USING (domain)),
reach AS (SELECT a AS ip, a AS other FROM bridges UNION SELECT ip, b FROM reach JOIN bridges ON a = other),
members AS (SELECT * FROM routed JOIN (SELECT ip, min(other) AS root FROM reach GROUP BY ip) USING (ip))
SELECT DISTINCT domain, cluster, cluster_names, cluster_addresses
FROM members JOIN (SELECT root, min(domain) AS cluster, count(DISTINCT domain) AS cluster_names,
                          count(DISTINCT ip) AS cluster_addresses FROM members GROUP BY root) USING (root)
"""

PROPAGATED_RISK = f"""
WITH RECURSIVE routed AS ({_ROUTED}),
steps AS (
    SELECT DISTINCT domain, coalesce(is_phishing, false) AS is_confirmed, is_confirmed::DOUBLE AS risk, 0 AS step
    FROM routed LEFT JOIN ({LATEST_VERDICTS}) USING (domain)
    UNION ALL SELECT domain, is_confirmed, if(is_confirmed, 1, 0.85 * avg(value)), step + 1
    FROM (SELECT *, avg(risk) OVER (PARTITION BY ip) AS value FROM steps JOIN routed USING (domain) WHERE step < 10)
    GROUP BY domain, is_confirmed, step)
SELECT domain, is_confirmed, risk FROM steps WHERE step = 10
"""
