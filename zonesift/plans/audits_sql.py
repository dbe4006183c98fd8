"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.audits`."""

from zonesift.plans.reports_sql import CURRENT_REGISTRATIONS, CURRENT_RESPONSES
from zonesift.plans.shared_sql import (
    NAMED_RECORDS,
    LATEST_VERDICTS,
    canonical_name_sql,
    latest_per_domain_sql,
    suffix_parts_sql,
)

AUDITED_CERTIFICATES = rf"""
SELECT domain,
       if(regexp_full_match(not_after, '[A-Z][a-z][a-z]  ?\d\d? \d\d:\d\d:\d\d \d\d\d\d GMT'),
          try_strptime(replace(not_after, '  ', ' '), '%b %-d %H:%M:%S %Y GMT'), NULL) AS expires_at,
       epoch(expires_at) < epoch(observed_at) AS is_expired,
       coalesce(list_bool_or(list_transform(san, lambda n: n.kind = 'DNS'
           AND {canonical_name_sql("n.val")} IN (domain, regexp_replace(domain, '^[^.]*\.', '*.')))), false) AS covers_name,
       if(serial_number IS NULL, NULL, count(*) OVER (PARTITION BY serial_number)) AS names_on_serial
FROM ({latest_per_domain_sql("tls_probes", "probe_id")}) WHERE error_text IS NULL
"""

OFFSITE_REDIRECTS = rf"""
WITH redirected AS (
    SELECT domain, len(redirect_urls)::INT AS hops, rtrim(lower(regexp_replace(
               regexp_replace(regexp_extract(final_url, '://([^/?#]*)', 1), '.*@', ''), ':\d*$', '')), '.')
               AS final_host
    FROM ({CURRENT_RESPONSES}) WHERE len(redirect_urls) > 0 AND contains(final_url, '://')),
parts AS ({suffix_parts_sql("SELECT unnest([domain, final_host]) AS name FROM redirected")})
SELECT domain, final_host, d.registered_domain AS destination, hops,
       count(*) OVER (PARTITION BY d.registered_domain) AS names_to_destination
FROM redirected JOIN parts o ON o.name = domain JOIN parts d ON d.name = final_host
WHERE d.registered_domain NOT IN ('', o.registered_domain)
"""

BRANDS_IN_TITLES = f"""
WITH titled AS ({CURRENT_RESPONSES}),
watched AS ({suffix_parts_sql("SELECT lower(entry) AS name FROM config_lists WHERE list_name = 'domains'")}),
brands AS (SELECT label AS brand, list(registered_domain) AS own FROM watched WHERE label <> '' GROUP BY label)
SELECT domain, brand, title, contains(domain, brand) AS brand_in_name
FROM titled JOIN ({suffix_parts_sql("SELECT domain AS name FROM titled")}) ON name = domain
JOIN brands ON contains(lower(title), brand) AND NOT list_contains(own, registered_domain)
"""

ABUSE_BY_REGISTRAR = f"""
SELECT coalesce(nullif(trim(lower(registrar), ' '), ''), 'unknown') AS registrar, count(*) AS domain_count,
       count(*) FILTER (is_newly_registered) AS new_count, count(is_phishing) AS reviewed_count,
       count(*) FILTER (is_phishing) AS phishing_count, phishing_count / nullif(reviewed_count, 0) AS phishing_share,
       median(age_days::DOUBLE) AS median_age_days
FROM ({CURRENT_REGISTRATIONS}) LEFT JOIN ({LATEST_VERDICTS}) USING (domain) WHERE whois_error IS NULL GROUP BY 1
"""

ABUSE_BY_NAME_SERVER = f"""
SELECT name_server, count(*) AS domain_count, count(is_phishing) AS reviewed_count,
       count(*) FILTER (is_phishing) AS phishing_count, phishing_count / nullif(reviewed_count, 0) AS phishing_share
FROM (SELECT DISTINCT domain, {canonical_name_sql("ns_address")} AS name_server FROM ({NAMED_RECORDS}) WHERE query_type = 'NS')
LEFT JOIN ({LATEST_VERDICTS}) USING (domain) WHERE name_server IS NOT NULL GROUP BY name_server
"""

DANGLING_TARGETS = f"""
SELECT {canonical_name_sql("response_name")} AS owner_name, role, {canonical_name_sql("spelled")} AS target,
       epoch_ms(max(timestamp_ms)) AS last_seen
FROM (SELECT response_name, timestamp_ms, unnest(['cname', 'mx', 'ns']) AS role,
             unnest([cname_name, mx_address, ns_address]) AS spelled FROM dns_records)
WHERE owner_name IS NOT NULL AND target IN (
    SELECT domain FROM ({NAMED_RECORDS}) WHERE status_code = 3
    EXCEPT SELECT domain FROM ({NAMED_RECORDS}) WHERE status_code = 0)
GROUP BY ALL
"""

NAME_SERVER_MISMATCHES = f"""
WITH registered AS (
    SELECT domain, {canonical_name_sql("unnest(name_servers)")} AS server, true AS in_whois
    FROM ({latest_per_domain_sql("whois_lookups", "lookup_id")}) WHERE error_text IS NULL),
measured AS (
    SELECT domain, {canonical_name_sql("ns_address")} AS server, true AS in_dns FROM ({NAMED_RECORDS})
    WHERE query_type = 'NS' AND server IS NOT NULL AND day IS NOT NULL
    QUALIFY day = max(day) OVER (PARTITION BY domain))
SELECT domain, coalesce(list(server ORDER BY server) FILTER (in_dns IS NULL), []) AS only_registered,
       coalesce(list(server ORDER BY server) FILTER (in_whois IS NULL), []) AS only_measured,
       (count(*) FILTER (in_dns AND in_whois))::INT AS shared_count
FROM (SELECT DISTINCT * FROM registered WHERE server IS NOT NULL)
FULL JOIN (SELECT DISTINCT * FROM measured) USING (domain, server)
GROUP BY domain HAVING count(in_dns) > 0 AND count(in_whois) > 0 AND shared_count < count(*)
"""

MAIL_POLICIES = f"""
WITH facts AS (SELECT domain, query_type, {canonical_name_sql("mx_address")} AS host, mx_preference,
                      replace(lower(txt_text), '"', '') AS text FROM ({NAMED_RECORDS}))
SELECT domain, count(DISTINCT host) AS mail_hosts,
       first(host ORDER BY mx_preference NULLS LAST, host) FILTER (host IS NOT NULL) AS primary_host,
       count(*) FILTER (text = 'v=spf1' OR starts_with(text, 'v=spf1 ')) > 0 AS has_spf,
       '_dmarc.' || domain IN (SELECT domain FROM facts WHERE starts_with(text, 'v=dmarc1')) AS has_dmarc
FROM facts GROUP BY domain HAVING bool_or(query_type = 'MX')
"""

DNSSEC_BY_SUFFIX = f"""
SELECT suffix, count(*) AS domain_count, count(*) FILTER (has_key) AS with_key, count(*) FILTER (has_ds) AS with_ds,
       count(*) FILTER (has_key AND has_ds) AS with_both, count(*) FILTER (expired) AS with_expired_signature,
       with_both / domain_count AS secured_share
FROM (SELECT domain, bool_or(response_type = 'DNSKEY') AS has_key, bool_or(response_type = 'DS') AS has_ds,
             bool_or(rrsig_signature_expiration::HUGEINT * 1000 < timestamp_ms) AS expired
      FROM ({NAMED_RECORDS}) GROUP BY domain)
JOIN ({suffix_parts_sql(f"SELECT domain AS name FROM ({NAMED_RECORDS})")}) ON name = domain AND registered_domain = domain
GROUP BY suffix
"""
