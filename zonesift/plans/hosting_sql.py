"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.hosting`."""

from zonesift.plans.detection_sql import HIGH_RISK_PAIRS
from zonesift.plans.shared_sql import IPV4_PATTERN, NAMED_RECORDS, canonical_name_sql

_PRIVATE_RANGE = """CASE
    WHEN ip_number >> 24 = 10 THEN '10.0.0.0/8' WHEN ip_number >> 20 = 172 * 16 + 1 THEN '172.16.0.0/12'
    WHEN ip_number >> 16 = 192 * 256 + 168 THEN '192.168.0.0/16' WHEN ip_number >> 24 = 127 THEN '127.0.0.0/8'
    WHEN ip_number >> 16 = 169 * 256 + 254 THEN '169.254.0.0/16' END"""
_NARROWEST_RANGE_JOIN = """
LEFT JOIN geo_ranges ON ip_number BETWEEN range_start AND range_end
QUALIFY rank() OVER (PARTITION BY ip ORDER BY range_end::HUGEINT - range_start, range_id) = 1
"""
_PTR_RECORDS = f"""
SELECT DISTINCT domain AS reverse_name, {canonical_name_sql("ptr_name")} AS hostname
FROM ({NAMED_RECORDS}) WHERE hostname NOT NULL
"""
_VALID_ADDRESSES = f"""
SELECT DISTINCT domain, ip4_address AS ip,
       list_reduce(string_split(ip4_address, '.')::BIGINT[], lambda total, part: total * 256 + part) AS ip_number
FROM ({NAMED_RECORDS}) WHERE regexp_full_match(ip4_address, '{IPV4_PATTERN}')
"""

ADDRESS_REPORTS = f"""
WITH parts AS (
    SELECT ip, list_transform(string_split(ip, '.'), lambda p: CASE
               WHEN regexp_full_match(p, '[1-9][0-9]*') THEN p::DOUBLE
               WHEN regexp_full_match(p, '0[xX][0-9a-fA-F]+') THEN try_cast(lower(p) AS UBIGINT)
               WHEN regexp_full_match(p, '0[0-7]*')
                   THEN list_reduce(string_split(p, '')::DOUBLE[], lambda total, digit: total * 8 + digit) END) AS v
    FROM (SELECT DISTINCT unnest([ip4_address, ip6_address]) AS ip FROM dns_records) WHERE ip <> ''),
numbered AS (
    SELECT ip, len(v) <= 4 AND list_count(v) = len(v) AND coalesce(list_max(v[:-2]), 0) < 256
               AND v[-1] < 256 ** (5 - len(v)) AS is_valid,
           if(is_valid, v[-1] + coalesce(list_sum(list_transform(v[:-2], lambda x, i: x * 256 ** (4 - i))), 0),
              NULL)::BIGINT AS ip_number
    FROM parts)
SELECT ip, is_valid, if(is_valid, NULL, 'Invalid IP address format') AS error, if(is_valid, 'IPv4', NULL) AS ip_type,
       ip_number, if(is_valid, {_PRIVATE_RANGE} IS NOT NULL, NULL) AS is_private,
       country, country_code, region_name, city, latitude, longitude, time_zone, org, asn, hostname
FROM numbered
LEFT JOIN (SELECT reverse_name, min(hostname) AS hostname FROM ({_PTR_RECORDS}) GROUP BY 1) ON reverse_name = printf(
    '%d.%d.%d.%d.in-addr.arpa', ip_number % 256, (ip_number >> 8) % 256, (ip_number >> 16) % 256, ip_number >> 24)
{_NARROWEST_RANGE_JOIN}
"""

PRIVATE_EXPOSURES = f"""
SELECT domain, ip, private_range, bool_or(private_range IS NULL) OVER (PARTITION BY domain) AS also_public
FROM (SELECT *, {_PRIVATE_RANGE} AS private_range FROM ({_VALID_ADDRESSES})) QUALIFY private_range IS NOT NULL
"""

REVERSE_CONFIRMATIONS = f"""
WITH forward AS (SELECT domain, ip4_address FROM ({NAMED_RECORDS}) WHERE ip4_address IS NOT NULL)
SELECT ip, hostname, CASE WHEN EXISTS (FROM forward WHERE domain = hostname AND ip4_address = ip) THEN 'confirmed'
                          WHEN EXISTS (FROM forward WHERE domain = hostname) THEN 'mismatch'
                          ELSE 'unmeasured' END AS outcome
FROM (SELECT DISTINCT ip4_address AS ip FROM dns_records WHERE regexp_full_match(ip4_address, '{IPV4_PATTERN}'))
JOIN ({_PTR_RECORDS}) ON reverse_name = array_to_string(list_reverse(string_split(ip, '.')), '.') || '.in-addr.arpa'
"""

NAMES_BY_ADDRESS = f"""
SELECT ip, domain, epoch_ms(min(timestamp_ms)) AS first_seen, epoch_ms(max(timestamp_ms)) AS last_seen,
       count(*) OVER (PARTITION BY ip) AS names_on_ip
FROM (SELECT domain, timestamp_ms, unnest([ip4_address, ip6_address]) AS ip FROM ({NAMED_RECORDS}))
WHERE ip <> '' GROUP BY ip, domain
"""

GEOGRAPHY = f"""
SELECT ['network', 'country', NULL, 'all'][grouping(country_code, asn) + 1] AS level, country_code, asn,
       count(DISTINCT ip) AS address_count, count(DISTINCT domain) AS domain_count
FROM (SELECT domain, ip, coalesce(country_code, 'unknown') AS country_code, coalesce(asn, 'unknown') AS asn
      FROM ({_VALID_ADDRESSES}) {_NARROWEST_RANGE_JOIN})
GROUP BY ROLLUP (country_code, asn)
"""

RISK_BY_NETWORK = f"""
SELECT asn, count(*) AS domain_count, count(risky) AS high_risk_count, count(risky) / count(*) AS high_risk_share
FROM (SELECT DISTINCT domain, asn FROM ({NAMED_RECORDS}) WHERE asn IS NOT NULL)
LEFT JOIN (SELECT DISTINCT {canonical_name_sql("suspect")} AS risky FROM ({HIGH_RISK_PAIRS})) ON risky = domain GROUP BY asn
"""

ADDRESS_CHURN = f"""
WITH answers AS (SELECT * FROM ({NAMED_RECORDS}) WHERE ip4_address <> '' AND day IS NOT NULL),
days AS (SELECT domain, day, list_sort(list(DISTINCT ip4_address)) AS ips FROM answers GROUP BY ALL),
moves AS (SELECT domain, ips <> lag(ips, 1, ips) OVER (PARTITION BY domain ORDER BY day) AS moved FROM days)
SELECT * FROM (
    SELECT domain, count(DISTINCT ip4_address) AS address_count, count(DISTINCT asn) AS network_count,
           count(DISTINCT country) AS country_count, min(response_ttl) FILTER (response_ttl >= 0) AS min_ttl
    FROM answers GROUP BY domain HAVING address_count >= 2)
JOIN (SELECT domain, count(*) AS days_seen, count(*) FILTER (moved) AS change_days FROM moves GROUP BY domain)
USING (domain)
"""
