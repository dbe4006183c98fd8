"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.reports`."""

from zonesift.plans.shared_sql import (
    NAMED_RECORDS,
    canonical_name_sql,
    latest_per_domain_sql,
    suffix_parts_sql,
)

CURRENT_REGISTRATIONS = f"""
SELECT domain, registrar, creation_date[1] AS created_at, expiration_date, updated_date, name_servers,
       floor((epoch(TIMESTAMP '2025-01-05') - epoch(created_at)) / 86400)::INT AS age_days,
       coalesce(age_days < 30, false) AS is_newly_registered, whois_error
FROM (SELECT domain, error_text AS whois_error FROM ({latest_per_domain_sql("whois_lookups", "lookup_id")}))
LEFT JOIN (SELECT * FROM ({latest_per_domain_sql("whois_lookups", "lookup_id")}) WHERE error_text IS NULL) USING (domain)
"""


def _distinguished_name_sql(column: str) -> str:
    return f"""
    SELECT domain, list_sort(list(attr || '=' || val)) AS pairs, max(val) FILTER (attr = 'commonName') AS common_name
    FROM (SELECT domain, part[1].attr AS attr, arg_max(part[1].val, place) AS val
          FROM (SELECT domain, unnest({column}) AS part, generate_subscripts({column}, 1) AS place FROM good)
          WHERE part[1].attr IS NOT NULL AND part[1].val IS NOT NULL GROUP BY ALL)
    GROUP BY domain"""


CURRENT_CERTIFICATES = f"""
WITH probes AS ({latest_per_domain_sql("tls_probes", "probe_id")}), good AS (SELECT * FROM probes WHERE error_text IS NULL)
SELECT domain, if(tls_error IS NULL, coalesce(s.pairs, []), NULL) AS subject_pairs,
       if(tls_error IS NULL, coalesce(i.pairs, []), NULL) AS issuer_pairs, i.common_name AS issuer_name,
       cert_version, serial_number, not_before, not_after, list_transform(san, lambda n: n.val) AS alt_names, tls_error
FROM (SELECT domain, error_text AS tls_error FROM probes) LEFT JOIN good USING (domain)
LEFT JOIN ({_distinguished_name_sql("subject")}) s USING (domain) LEFT JOIN ({_distinguished_name_sql("issuer")}) i USING (domain)
"""

_LATEST_HTTPS = latest_per_domain_sql("http_probes", "probe_id", "protocol = 'https'")

CURRENT_RESPONSES = f"""
WITH secure AS ({_LATEST_HTTPS}), plain AS ({latest_per_domain_sql("http_probes", "probe_id", "protocol = 'http'")}),
chosen AS (SELECT * FROM (FROM secure UNION ALL FROM plain) WHERE error_text IS NULL
           QUALIFY row_number() OVER (PARTITION BY domain ORDER BY protocol DESC) = 1)
SELECT domain, c.protocol, c.status_code, c.final_url,
       list_transform(c.history, lambda h: h.url) AS redirect_urls,
       list_transform(c.history, lambda h: h.status_code) AS redirect_codes, length(c.body)::INT AS content_length,
       string_split(string_split(c.body, '<title>')[2], '</title>')[1] AS title,
       secure.error_text AS https_error, if(c.protocol = 'https', NULL, plain.error_text) AS http_error
FROM (SELECT domain FROM ({latest_per_domain_sql("http_probes", "probe_id")}))
LEFT JOIN chosen c USING (domain) LEFT JOIN secure USING (domain) LEFT JOIN plain USING (domain)
"""

_ALL_NAMES = f"""
SELECT {canonical_name_sql("spelled")} AS name
FROM (SELECT unnest([query_name, cname_name, mx_address, ns_address]) AS spelled FROM dns_records)
"""

DOMAIN_REPORTS = f"""
SELECT domain, registered_domain, coalesce(record_types, []) AS record_types, coalesce(ips, []) AS ip_addresses,
       registrar, age_days, whois_error, issuer_name, tls_error, protocol, status_code, final_url, title,
       coalesce(is_newly_registered, false) AS is_newly_registered,
       tls.domain IS NOT NULL AND tls_error IS NULL AS has_ssl, coalesce(proxied, false) AS uses_cloudflare,
       suffix IN ('tk', 'ml', 'ga', 'cf', 'gq', 'top', 'xyz') AS suspicious_tld
FROM (SELECT name AS domain, * FROM ({suffix_parts_sql(_ALL_NAMES)}))
LEFT JOIN (SELECT domain, list_sort(list(DISTINCT response_type) FILTER (response_type = query_type)) AS record_types,
                  list_sort(list(DISTINCT ip4_address) FILTER (ip4_address IS NOT NULL)) AS ips
           FROM ({NAMED_RECORDS}) GROUP BY domain) USING (domain)
LEFT JOIN ({CURRENT_REGISTRATIONS}) USING (domain)
LEFT JOIN ({CURRENT_CERTIFICATES}) tls USING (domain)
LEFT JOIN ({CURRENT_RESPONSES}) USING (domain)
LEFT JOIN (SELECT domain, list_bool_or(list_transform(headers, lambda h: h.val ILIKE '%cloudflare%')) AS proxied
           FROM ({_LATEST_HTTPS}) WHERE error_text IS NULL) USING (domain)
"""

SECURITY_FLAGS = f"SELECT domain, is_newly_registered, has_ssl, uses_cloudflare, suspicious_tld FROM ({DOMAIN_REPORTS})"

RECORD_PROFILES = f"""
WITH asked AS (SELECT row_number() OVER () AS id, * FROM ({NAMED_RECORDS}) WHERE query_type IS NOT NULL),
cells AS (SELECT id, query_type, unnest(list_zip(
                 list_value(unpack(alias(COLUMNS(*)))), list_value(unpack(COLUMNS(*)::VARCHAR)), range(200))) AS cell
          FROM asked WHERE response_type = query_type),
texts AS (SELECT id, string_agg(cell[2], ' ' ORDER BY cell[3]) AS text FROM cells
          WHERE CASE query_type WHEN 'A' THEN cell[1] = 'ip4_address' WHEN 'AAAA' THEN cell[1] = 'ip6_address'
                ELSE starts_with(cell[1], lower(query_type) || '_') END
          GROUP BY id)
SELECT domain, query_type AS record_type,
       coalesce(list_sort(list(DISTINCT text) FILTER (text IS NOT NULL)), []) AS record_values,
       if(count(text) = 0, max(status_code), NULL) AS failure_code
FROM asked LEFT JOIN texts USING (id) GROUP BY domain, query_type
"""
