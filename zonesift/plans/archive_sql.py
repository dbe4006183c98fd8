"""DuckDB SQL equivalents of the queries in :mod:`zonesift.plans.archive`.

HTML is parsed with regular expressions, which is sufficient for listings with quoted attributes, closed tags,
no nested tables and only the most common entities.
"""


def _unescape_html(sql_expr: str) -> str:
    return f"replace(regexp_replace({sql_expr}, '&#(61|x3D);', '=', 'g'), '&amp;', '&')"


_TABLES = r"""
SELECT url, status_code, regexp_extract(url, '^.*?://[^/]*') AS root, regexp_extract(
    regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table[^>]* id="index_table".*?</table>') AS listing
FROM index_pages
"""
_ANCHOR = """'(?is)<a (?:"[^"]*"|[^>"])*>.*?</a>'"""
_HAS_HREF = "regexp_matches(anchor, '(?i) href=')"
_HREF = _unescape_html("""regexp_extract(anchor, '(?i) href=["'']([^"'']*)', 1)""")
_TEXT = _unescape_html(
    r"""regexp_replace(anchor, '\s*<(?:"[^"]*"|[^>"])*>\s*', '', 'g')"""
)

TABLE_LINKS = rf"""
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY place))::INT AS position,
       {_TEXT} AS link_text, {_HREF} AS href, if(starts_with(href, 'http'), href, root || href) AS link_url
FROM (SELECT url, root, unnest(anchors) AS anchor, generate_subscripts(anchors, 1) AS place
      FROM (SELECT *, regexp_extract_all(listing, {_ANCHOR}) AS anchors FROM ({_TABLES}) WHERE status_code < 400))
WHERE {_HAS_HREF}
"""

ENTRY_LINKS = rf"""
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY place))::INT AS position,
       regexp_replace(replace(
           CASE WHEN regexp_matches(href, '^\w+:') THEN href
                WHEN starts_with(href, '//') THEN string_split(url, '/')[1] || href
                WHEN regexp_matches(href, '^([/?#]|$)') THEN root || href
                ELSE root || '/' || regexp_replace(href, '^(\.\.?/)+', '') END, '/./', '/'), '/[^/]+/\.\./', '/')
           AS link_url
FROM (SELECT *, regexp_extract(cell, {_ANCHOR}) AS anchor, {_HREF} AS href
      FROM (SELECT url, root, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
            FROM (SELECT *, regexp_extract_all(listing, '(?is)<td class="(?:[^"]* )?ellipsis[" ].*?</td>') AS cells
                  FROM ({_TABLES}) WHERE status_code = 200)))
WHERE {_HAS_HREF}
"""

_DAY_LINKS = f"""
WITH links AS ({TABLE_LINKS})
SELECT DISTINCT s.link_text AS source, y.link_text AS year, m.link_text AS month, d.link_text AS day,
       d.link_url AS day_url, dense_rank() OVER (PARTITION BY d.url ORDER BY d.position) AS place
FROM links s JOIN links y ON y.url = s.link_url JOIN links m ON m.url = y.link_url JOIN links d ON d.url = m.link_url
WHERE s.url LIKE '%/archive/dns/zones' AND s.link_text LIKE 'source=%' AND y.link_text LIKE 'year=%'
  AND m.link_text LIKE 'month=%' AND d.link_text LIKE 'day=%'
"""

FILE_LINKS = f"""
SELECT source, year, month, day, place, link_url AS file_url
FROM ({_DAY_LINKS}) JOIN ({TABLE_LINKS}) ON url = day_url WHERE href LIKE '%.parquet'
"""

CATALOGUE = f"""
SELECT DISTINCT * EXCLUDE (place), string_split(file_url, '/')[-1] AS file_name,
       replace(file_name, '.parquet', '') AS base_name
FROM ({FILE_LINKS})
"""

SELECTED_DAYS = f"""
SELECT *, count(*) OVER (PARTITION BY selection) AS selected_days
FROM (SELECT DISTINCT * EXCLUDE (place), unnest([
          'all', if(year LIKE '%2025' AND month LIKE '%1' AND day = 'day=02', 'date', NULL),
          if(source IN ('source=test', 'source=qm'), 'sources', NULL), if(place <= 2, 'first_two', NULL)]) AS selection
      FROM ({_DAY_LINKS}))
WHERE selection IS NOT NULL
"""

_CRAWL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT url, link_url FROM ({ENTRY_LINKS})),
depths (start_url, url, depth) USING KEY (start_url, url) AS (
    SELECT url, url, 1 FROM index_pages WHERE url LIKE '%/archive'
    UNION ALL SELECT DISTINCT d.start_url, link_url, d.depth + 1 FROM depths d JOIN edges USING (url)
    WHERE NOT EXISTS (FROM recurring.depths known WHERE known.start_url = d.start_url AND known.url = link_url))
"""

SITE_TREES = f"""{_CRAWL}
SELECT p.start_url, p.url AS parent_url, c.url AS child_url, p.depth AS parent_depth, c.depth AS child_depth,
       (SELECT count(*) FROM depths v WHERE v.start_url = p.start_url AND v.depth <= 2) AS visited_count
FROM depths p JOIN edges USING (url) JOIN depths c ON c.start_url = p.start_url AND c.url = link_url WHERE p.depth <= 2
"""

REACHABLE_URLS = f"""{_CRAWL}
SELECT d.*, p.url IS NOT NULL AS is_stored, status_code,
       (SELECT count(*) FROM edges e WHERE e.url = d.url) AS child_count
FROM depths d LEFT JOIN index_pages p ON p.url = d.url
"""

REQUESTED_PAGES = f"""
WITH RECURSIVE requested (url, level) AS (
    SELECT url, 0 FROM index_pages WHERE url LIKE '%/archive/dns/zones'
    UNION SELECT link_url, level + 1 FROM requested JOIN ({TABLE_LINKS}) USING (url)
    WHERE starts_with(link_text, ['source=', 'year=', 'month=', 'day='][level + 1]))
SELECT url, min(level) AS level, status_code, html FROM requested LEFT JOIN index_pages USING (url) GROUP BY ALL
"""

DATASET_COVERAGE = rf"""
WITH RECURSIVE links AS ({ENTRY_LINKS}),
requested (url) AS (
    SELECT url FROM index_pages WHERE url LIKE '%/archive'
    UNION SELECT link_url FROM requested JOIN links USING (url) WHERE link_url NOT LIKE '%.parquet'),
days AS (
    SELECT url, regexp_extract(url, '/year=\d\d\d\d/month=\d\d/day=\d\d$') AS ending,
           url[:length(url) - length(ending)] AS dataset, try_strptime(ending, '/year=%Y/month=%m/day=%d')::DATE AS day
    FROM requested)
SELECT dataset, min(day) AS first_day, max(day) AS last_day, count(DISTINCT url) AS listed_days,
       count(DISTINCT url) FILTER (status_code IS DISTINCT FROM 200) AS failed_days,
       last_day - first_day + 1 - listed_days AS missing_days,
       count(DISTINCT link_url) FILTER (link_url LIKE '%.parquet') AS file_count,
       (SELECT count(*) FROM requested) AS requested_total
FROM days LEFT JOIN index_pages USING (url) LEFT JOIN links USING (url) WHERE day IS NOT NULL GROUP BY dataset
"""
