"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.portfolio`."""

from zonesift.plans.audits_sql import AUDITED_CERTIFICATES, MAIL_POLICIES
from zonesift.plans.reports_sql import CURRENT_REGISTRATIONS
from zonesift.plans.shared_sql import (
    HAS_ADJACENT_KEYWORD,
    IS_TOKEN,
    IS_TYPO,
    RULE_LISTS,
    edit_distance_sql,
    suffix_parts_sql,
)

_PROTECTED = f"""
SELECT * FROM ({suffix_parts_sql("SELECT lower(domain_name) AS name FROM brand_portfolio")}) WHERE registered_domain <> ''
"""
QUERIED_REGISTRATIONS = f"""
SELECT * FROM ({suffix_parts_sql("SELECT lower(query_name) AS name FROM dns_records")}) WHERE registered_domain <> ''
"""

PORTFOLIO_TYPOSQUATS = f"""
WITH held AS (SELECT owner_id, registered_domain FROM brand_portfolio JOIN ({_PROTECTED}) ON name = lower(domain_name)),
near AS (
    SELECT *, if(strlen(m || q) = length(m || q), levenshtein(m, q), {edit_distance_sql("m", "q")})::INT AS edit_distance
    FROM (SELECT DISTINCT registered_domain AS protected, label AS m FROM ({_PROTECTED})),
         (SELECT DISTINCT registered_domain AS suspect, label AS q FROM ({QUERIED_REGISTRATIONS}))
    WHERE protected <> suspect AND abs(length(m) - length(q)) <= 2)
SELECT protected, suspect, edit_distance,
       EXISTS (FROM held a JOIN held b USING (owner_id)
               WHERE a.registered_domain = protected AND b.registered_domain = suspect) AS same_owner
FROM near, ({RULE_LISTS}) WHERE {IS_TYPO}
"""

PORTFOLIO_COMBO_SQUATS = f"""
SELECT DISTINCT protected, suspect, {HAS_ADJACENT_KEYWORD} AS with_keyword, contains(subdomain, m) AS in_subdomain,
       {IS_TOKEN} AS as_token
FROM (SELECT registered_domain AS protected, label AS m FROM ({_PROTECTED})),
     (SELECT rtrim(name, '.') AS suspect, label AS q, subdomain, registered_domain FROM ({QUERIED_REGISTRATIONS})),
     ({RULE_LISTS})
WHERE registered_domain <> protected AND contains(suspect, m) AND (with_keyword OR in_subdomain OR as_token)
"""

ONE_ERROR_VARIANTS = f"""
WITH places AS (SELECT *, unnest(generate_series(1, length(label))) AS i FROM ({_PROTECTED})),
changes AS (
    SELECT places.*, kind, label[:i - 1] || lower(substitute) || label[i + 1:] AS changed
    FROM places JOIN char_pairs ON original = label[i] AND kind IN ('confusable', 'keyboard')
    UNION ALL SELECT *, 'omission', label[:i - 1] || label[i + 1:] FROM places
    UNION ALL SELECT *, 'swap', label[:i - 1] || label[i + 1] || label[i] || label[i + 2:] FROM places),
live AS (SELECT registered_domain FROM ({QUERIED_REGISTRATIONS})
         WHERE name IN (SELECT lower(query_name) FROM dns_records WHERE status_code = 0))
SELECT *, candidate IN (FROM live) AS in_use
FROM (SELECT registered_domain AS protected, changed || '.' || suffix AS candidate,
             list_sort(list(DISTINCT kind)) AS kinds
      FROM changes WHERE changed NOT IN ('', label) GROUP BY ALL)
"""

WEAK_SPOTS = f"""
SELECT domain, owner_id,
       floor((epoch(expiration_date) - epoch(DATE '2025-01-05')) / 86400)::INT AS registration_days_left,
       floor((epoch(expires_at) - epoch(DATE '2025-01-05')) / 86400)::INT AS certificate_days_left,
       if(registration_days_left < 30, ['registration_expiring'], [])
       || if(certificate_days_left < 30, ['certificate_expiring'], [])
       || if(NOT has_spf, ['no_spf'], []) || if(NOT has_dmarc, ['no_dmarc'], []) AS warnings
FROM (SELECT DISTINCT owner_id, registered_domain AS domain
      FROM brand_portfolio JOIN ({_PROTECTED}) ON name = lower(domain_name))
LEFT JOIN ({CURRENT_REGISTRATIONS}) USING (domain) LEFT JOIN ({AUDITED_CERTIFICATES}) USING (domain)
LEFT JOIN ({MAIL_POLICIES}) USING (domain)
"""

_TRIGRAMS = "list_distinct(list_transform(generate_series(1, length(label) - 2), lambda i: label[i:i + 2]))"

SIMILAR_LABELS = f"""
SELECT p.label AS protected_label, s.label AS suspect_label, count(*) / (p.size + s.size - count(*)) AS similarity
FROM (SELECT DISTINCT label, len({_TRIGRAMS}) AS size, unnest({_TRIGRAMS}) AS trigram FROM ({_PROTECTED})) p
JOIN (SELECT DISTINCT label, len({_TRIGRAMS}) AS size, unnest({_TRIGRAMS}) AS trigram FROM ({QUERIED_REGISTRATIONS})) s
USING (trigram) WHERE p.label <> s.label GROUP BY p.label, s.label, p.size, s.size HAVING similarity >= 0.6
"""

SINGLE_ERROR_FAMILIES = f"""
WITH RECURSIVE spellings AS (
    SELECT label, count(DISTINCT registered_domain) AS registrations FROM ({QUERIED_REGISTRATIONS}) GROUP BY label),
places AS (SELECT label, i, label[:i - 1] AS head, label[i + 1:] AS tail
           FROM (SELECT label, unnest(generate_series(1, length(label))) AS i FROM spellings)),
one_way AS (
    SELECT p.label AS a, o.label AS b FROM places p JOIN places o USING (head, tail)
    UNION SELECT p.label, o.label FROM places p JOIN spellings o ON o.label = head || tail
    UNION SELECT p.label, o.label FROM places p JOIN spellings o
    ON o.label = head || tail[1] || p.label[i] || tail[2:]),
links AS (SELECT a, b FROM one_way WHERE a <> b UNION SELECT b, a FROM one_way WHERE a <> b),
reach AS (SELECT a AS label, a AS other FROM links UNION SELECT label, b FROM reach JOIN links ON a = other)
SELECT * FROM (SELECT label, min(other) AS family, count(*) AS family_size FROM reach GROUP BY label)
JOIN (SELECT a AS label, count(*) AS neighbours FROM links GROUP BY a) USING (label) JOIN spellings USING (label)
"""
