"""DuckDB reference queries for :mod:`zonesift.plans.storage`, computed from the input tables only."""

from zonesift.plans.archive_sql import FILE_LINKS
from zonesift.plans.ingest_sql import NUMBERED_ROWS
from zonesift.plans.shared_sql import IPV4_PATTERN, ROW_NAMES

ONE_DAY_RECORD_COUNTS = """
SELECT source, '2025' AS year, '01' AS month, '02' AS day, query_type,
       count(DISTINCT (file_url, row_no)) AS record_count, count(DISTINCT file_url) AS file_count
FROM dns_records JOIN (VALUES ('test'), ('xa')) sources(source)
ON contains(file_url, '/source=' || source || '/year=2025/month=01/day=02/') GROUP BY ALL
"""

QUARANTINED_RECORDS = f"""
SELECT DISTINCT file_url, row_no, query_name, list_filter([
    if(query_name IS NULL OR rtrim(query_name, '.') = '', 'no_name', NULL), if(query_type IS NULL, 'no_type', NULL),
    if(timestamp_ms IS NULL, 'no_time', NULL),
    if(response_type = 'A' AND NOT regexp_full_match(coalesce(ip4_address, ''), '{IPV4_PATTERN}'), 'bad_address', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM dns_records WHERE len(reasons) > 0
"""

BATCH_NAME_COUNTS = f"""
WITH batched AS (SELECT file_url, place // 1000 + 1 AS batch_no, {ROW_NAMES} AS names FROM ({NUMBERED_ROWS})),
seen AS (SELECT file_url, batch_no, unnest(names) AS name FROM batched)
SELECT *, (SELECT count(DISTINCT name) FROM seen s WHERE s.file_url = b.file_url AND s.batch_no = b.batch_no)
           AS batch_domains,
       (SELECT count(DISTINCT name) FROM seen s WHERE s.file_url = b.file_url AND s.batch_no <= b.batch_no)
           AS domains_so_far
FROM (SELECT file_url, batch_no, count(*) AS row_count FROM batched GROUP BY ALL) b
"""

STORE_AUDIT = f"""
SELECT file_url, CASE WHEN listed IS NULL THEN 'unlisted' WHEN kept IS NULL THEN 'pending' ELSE 'stored' END AS state,
       coalesce(kept, 0) AS stored_rows, coalesce(delivered - kept, 0) AS extra_copies,
       count(*) OVER (PARTITION BY string_split(file_url, '/')[-1]) > 1 AS name_shared
FROM (SELECT DISTINCT file_url, true AS listed FROM ({FILE_LINKS}))
FULL JOIN (SELECT file_url, count(DISTINCT row_no) AS kept, count(*) AS delivered FROM dns_records GROUP BY 1)
USING (file_url)
"""
