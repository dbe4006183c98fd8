"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.detection`."""

from zonesift.plans.shared_sql import (
    HAS_ADJACENT_KEYWORD,
    IS_TOKEN,
    IS_TYPO,
    ROW_NAMES,
    RULE_LISTS,
    edit_distance_sql,
    suffix_parts_sql,
)

FOUND_NAMES = f"SELECT DISTINCT * FROM (SELECT unnest({ROW_NAMES}) AS domain FROM dns_records) WHERE domain IS NOT NULL"
WATCHED_NAMES = "SELECT DISTINCT entry AS domain FROM config_lists WHERE list_name = 'domains' AND entry IS NOT NULL"


def _label_parts(names_sql: str) -> str:
    return f"""
    SELECT domain, if(len(labels) > 2, array_to_string(labels[:-3], '.'), '') AS subdomain,
           coalesce(labels[-2], labels[1]) AS main_label, concat_ws('.', labels[-2], labels[-1]) AS base
    FROM (SELECT domain, string_split(lower(domain), '.') AS labels FROM ({names_sql}))"""


def name_flags(names_sql: str) -> str:
    return f"""
    SELECT name AS domain, length(name) > 30 AS suspicious_length,
           EXISTS (FROM config_lists WHERE list_name = 'tlds' AND entry = '.' || suffix) AS suspicious_tld
    FROM ({suffix_parts_sql(f"SELECT domain AS name FROM ({names_sql})")})"""


def _brand_matches(targets_sql: str, suspects_sql: str) -> str:
    return f"""
    WITH RECURSIVE compared AS (
        SELECT target, name AS suspect, brand, lower(spelled) AS piece
        FROM (SELECT domain AS target, lower(string_split(domain, '.')[1]) AS brand FROM ({targets_sql})),
             (SELECT *, unnest([subdomain] || string_split(label, '-')) AS spelled
              FROM ({suffix_parts_sql(f"SELECT domain AS name FROM ({suspects_sql})")}))
        WHERE spelled <> '' AND registered_domain <> brand || '.' || suffix
          AND 2 * (length(piece) - length(translate(piece, brand, ''))) / length(piece || brand) >= 0.7),
    stretches AS (
        SELECT DISTINCT piece, brand, piece AS a, brand AS b, 0 AS matched FROM compared
        UNION ALL
        SELECT piece, brand, unnest([a[:strpos(a, run) - 1], a[strpos(a, run) + length(run):]]),
               unnest([b[:strpos(b, run) - 1], b[strpos(b, run) + length(run):]]), unnest([length(run)::INT, 0])
        FROM (SELECT *, list_filter(flatten(list_transform(generate_series(length(a), 1, -1), lambda n:
                  list_transform(generate_series(1, length(a) - n + 1), lambda i: a[i:i + n - 1]))),
                  lambda candidate: contains(b, candidate))[1] AS run FROM stretches)
        WHERE run IS NOT NULL)
    SELECT target, suspect, max(ratio) AS best_ratio
    FROM compared JOIN (SELECT piece, brand, 2 * sum(matched) / length(piece || brand) AS ratio
                        FROM stretches GROUP BY piece, brand) USING (piece, brand)
    GROUP BY ALL HAVING best_ratio >= 0.7"""


def _rule_flags(targets_sql: str, suspects_sql: str) -> str:
    return f"""
    SELECT target, suspect, edit_distance,
           abs(length(m) - length(q)) <= 10 AND list_bool_or(list_transform(differing, lambda i:
               list_contains(confusable, [m[i], q[i]]) OR (m[i] = 'm' AND q[i:i + 1] = 'rn')
               OR ((least(length(m), length(q)) - len(differing)) / greatest(length(m), length(q)) > 0.6
                   AND list_contains(confusable, [q[i], m[i]])))) AS char_substitution,
           different AND edit_distance IS NOT NULL AND ({IS_TYPO} OR (
               contains(target, '.') AND string_split(lower(target), '.')[:-2] = string_split(lower(suspect), '.')[:-2]
           )) AS typosquatting,
           different AND ({HAS_ADJACENT_KEYWORD} OR (sub <> '' AND contains(sub, m)) OR (m = q AND other_base))
               AS combo_squatting,
           different AND contains(lower(suspect), m) AND ((sub <> '' AND contains(sub, m)) OR {IS_TOKEN}
               OR list_bool_or(list_transform(keywords, lambda k:
                   q IN (m || '-' || k, m || '_' || k, k || '-' || m, k || '_' || m)))
               OR (contains(q, m) AND sub <> '' AND list_has_any(
                   keywords, string_split(sub, '.') || string_split(sub, '-') || string_split(sub, '_'))))
               AS subdomain_impersonation
    FROM (SELECT *, list_filter(generate_series(1, least(length(m), length(q))), lambda i: m[i] <> q[i]) AS differing,
                 CASE WHEN abs(length(m) - length(q)) > 2 THEN NULL
                      WHEN strlen(m || q) = length(m || q) THEN levenshtein(m, q)
                      ELSE {edit_distance_sql("m", "q")} END::INT AS edit_distance
          FROM (SELECT t.domain AS target, s.domain AS suspect, t.main_label AS m, s.main_label AS q,
                       s.subdomain AS sub, t.base <> s.base AS other_base,
                       lower(t.domain) <> lower(s.domain) AS different
                FROM ({_label_parts(targets_sql)}) t, ({_label_parts(suspects_sql)}) s
                WHERE t.domain <> '' AND s.domain <> '')), ({RULE_LISTS})"""


def scored_pairs(targets_sql: str, suspects_sql: str) -> str:
    """Build SQL that scores every pair of ``domain`` values from the two queries against all five pairwise rules."""
    return f"""
    SELECT target, suspect, list(rule ORDER BY place) AS patterns, sum(points)::INT AS similarity_score
    FROM (SELECT target, suspect, unnest([1, 2, 3, 4, 5]) AS place, unnest([4, 3, 3, 4, 3]) AS points,
                 unnest(['char_substitution', 'typosquatting', 'combo_squatting', 'subdomain_impersonation',
                         'brand_impersonation']) AS rule,
                 unnest([char_substitution, typosquatting, combo_squatting, subdomain_impersonation,
                         best_ratio IS NOT NULL]) AS fired
          FROM ({_rule_flags(targets_sql, suspects_sql)})
          LEFT JOIN ({_brand_matches(targets_sql, suspects_sql)}) USING (target, suspect))
    WHERE fired GROUP BY target, suspect"""


LABEL_PARTS = _label_parts(FOUND_NAMES)
SUFFIX_PARTS = f"SELECT * RENAME (name AS domain) FROM ({suffix_parts_sql(f'SELECT domain AS name FROM ({FOUND_NAMES})')})"
NAME_FLAGS = f"""
SELECT *, suspicious_length::INT + 2 * suspicious_tld::INT AS name_score FROM ({name_flags(FOUND_NAMES)})
"""

_FLAGGED = _rule_flags(WATCHED_NAMES, FOUND_NAMES)
CHAR_SUBSTITUTIONS = f"SELECT target, suspect FROM ({_FLAGGED}) WHERE char_substitution"
TYPOSQUATS = (
    f"SELECT target, suspect, edit_distance FROM ({_FLAGGED}) WHERE typosquatting"
)
COMBO_SQUATS = f"SELECT target, suspect FROM ({_FLAGGED}) WHERE combo_squatting"
SUBDOMAIN_IMPERSONATIONS = (
    f"SELECT target, suspect FROM ({_FLAGGED}) WHERE subdomain_impersonation"
)
BRAND_IMPERSONATIONS = _brand_matches(WATCHED_NAMES, FOUND_NAMES)

SCORED_PAIRS = scored_pairs(WATCHED_NAMES, FOUND_NAMES)
HIGH_RISK_PAIRS = f"SELECT * FROM ({SCORED_PAIRS}) WHERE similarity_score >= 8"
