"""DuckDB equivalents of the parts of :mod:`zonesift.plans.learning` that can be expressed in SQL."""

from zonesift.plans.detection_sql import WATCHED_NAMES, name_flags, scored_pairs
from zonesift.plans.portfolio_sql import QUERIED_REGISTRATIONS
from zonesift.plans.shared_sql import LATEST_VERDICTS

RULE_EXAMPLES = f"""
SELECT is_phishing, suspicious_length, suspicious_tld, 'char_substitution' IN fired AS char_substitution,
       'typosquatting' IN fired AS typosquatting, 'combo_squatting' IN fired AS combo_squatting,
       'subdomain_impersonation' IN fired AS subdomain_impersonation,
       'brand_impersonation' IN fired AS brand_impersonation
FROM (SELECT domain, is_phishing, flatten(list(coalesce(patterns, []))) AS fired
      FROM ({LATEST_VERDICTS}) LEFT JOIN ({scored_pairs(WATCHED_NAMES, LATEST_VERDICTS)}) ON suspect = domain GROUP BY ALL)
JOIN ({name_flags(LATEST_VERDICTS)}) USING (domain)
"""

LABEL_SURPRISE = f"""
WITH steps AS (
    SELECT label, unnest(['start'] || string_split(label, '')) AS a, unnest(string_split(label, '') || ['end']) AS b
    FROM (SELECT DISTINCT label FROM ({QUERIED_REGISTRATIONS})))
SELECT label, avg(-log2(chance)) AS surprise_bits
FROM (SELECT label, (count(*) OVER (PARTITION BY a, b) + 1)
             / (count(*) OVER (PARTITION BY a) + (SELECT count(DISTINCT a) + 1 FROM steps WHERE a <> 'start')) AS chance
      FROM steps)
GROUP BY label
"""
