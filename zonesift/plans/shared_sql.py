"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference queries favor clarity over performance, using all-pairs comparisons where that is simplest. They share
no code with the Spark queries and are intended for small tables only.
"""


def canonical_name_sql(name: str) -> str:
    """Build an expression that lowercases a name and strips trailing dots, returning null if the result is empty."""
    return f"nullif(rtrim(lower({name}), '.'), '')"


def suffix_parts_sql(names_query: str) -> str:
    """Build a query that splits each distinct ``name`` in ``names_query`` using the public suffix rules."""
    return f"""
    SELECT name,
           coalesce(array_to_string(labels[1:greatest(len(labels) - taken - 1, 0)], '.'), '') AS subdomain,
           if(len(labels) > taken, labels[len(labels) - taken], '') AS label,
           if(taken = 0, '', array_to_string(labels[-taken:], '.')) AS suffix,
           if(label = '' OR suffix = '', '', label || '.' || suffix) AS registered_domain
    FROM (
        SELECT name, labels,
               coalesce(max(n - 1) FILTER (excepted.rule_text IS NOT NULL),
                        max(n) FILTER (coalesce(plain.rule_text, wild.rule_text) IS NOT NULL), 0) AS taken
        FROM (SELECT name, labels, unnest(generate_series(1, len(labels))) AS n
              FROM (SELECT DISTINCT name, string_split(rtrim(name, '.'), '.') AS labels FROM ({names_query})))
        LEFT JOIN suffix_rules plain ON plain.rule_text = lower(array_to_string(labels[-n:], '.'))
        LEFT JOIN suffix_rules excepted ON excepted.rule_text = '!' || lower(array_to_string(labels[-n:], '.'))
        LEFT JOIN suffix_rules wild ON wild.rule_text = lower(array_to_string(['*'] || labels[-n:][2:], '.'))
        GROUP BY name, labels)"""


def edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for Levenshtein distance in code points. DuckDB counts bytes, so map each character to one byte."""
    alphabet = f"string_split({left} || {right}, '')"
    encoded_operands = (
        f"if({operand} = '', '', array_to_string(list_transform(string_split({operand}, ''), "
        f"lambda c: chr(list_position(list_sort(list_distinct({alphabet})), c))), ''))"
        for operand in (left, right)
    )
    return f"levenshtein({', '.join(encoded_operands)})"


def latest_per_domain_sql(table: str, id_column: str, condition: str = "true") -> str:
    """Build a query for the latest row per canonical domain among the rows matching ``condition``."""
    return f"""
    SELECT * FROM (SELECT {canonical_name_sql("domain_name")} AS domain, * FROM {table} WHERE {condition})
    WHERE domain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY observed_at DESC, {id_column} DESC) = 1"""


# Whether labels m and q differ by a typo, given their precomputed edit_distance.
IS_TYPO = """(
    (length(m) = length(q) AND list_bool_or(list_transform(generate_series(1, length(m)), lambda i:
        m[i] <> q[i] AND m[:i - 1] = q[:i - 1] AND (
            (m[i + 1:] = q[i + 1:] AND list_contains(keyboard, [m[i], q[i]]))
            OR (m[i] = q[i + 1] AND m[i + 1] = q[i] AND m[i + 2:] = q[i + 2:])))))
    OR (abs(length(m) - length(q)) = 1 AND edit_distance = 1)
    OR (greatest(length(m), length(q)) > 0 AND edit_distance / greatest(length(m), length(q)) < 0.2))"""

# Whether the entire text before or after the first occurrence of m in q is a phishing keyword.
HAS_ADJACENT_KEYWORD = """(contains(q, m) AND (
    (strpos(q, m) > 1 AND list_contains(keywords, rtrim(q[:strpos(q, m) - 1], '-')))
    OR (q[strpos(q, m) + length(m):] <> '' AND list_contains(keywords, ltrim(q[strpos(q, m) + length(m):], '-')))))"""

IS_TOKEN = """((contains(q, '-') AND list_contains(string_split(q, '-'), m))
    OR (contains(q, '_') AND list_contains(string_split(q, '_'), m)))"""

RULE_LISTS = """
SELECT (SELECT coalesce(list(entry), []) FROM config_lists WHERE list_name = 'keywords' AND entry NOT NULL) AS keywords,
       (SELECT coalesce(list([original, substitute]), []) FROM char_pairs WHERE kind = 'confusable') AS confusable,
       (SELECT coalesce(list([original, substitute]), []) FROM char_pairs WHERE kind = 'keyboard') AS keyboard
"""

ROW_NAMES = "[rtrim(query_name, '.'), cname_name, mx_address, ns_address]"
PARTITION_DATE = r"""try_strptime(
    regexp_extract(file_url, '/year=\d{4}/month=\d\d/day=\d\d/'), '/year=%Y/month=%m/day=%d/')::DATE"""
IPV4_PATTERN = (
    r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}"
)

NAMED_RECORDS = f"""
SELECT * FROM (SELECT {canonical_name_sql("query_name")} AS domain, epoch_ms(timestamp_ms)::DATE AS day, * FROM dns_records)
WHERE domain IS NOT NULL
"""
LATEST_VERDICTS = f"SELECT domain, is_phishing FROM ({latest_per_domain_sql('domain_verdicts', 'verdict_id', 'is_phishing IS NOT NULL')})"
