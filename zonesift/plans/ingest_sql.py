"""DuckDB reference queries for :mod:`zonesift.plans.ingest`, computed directly from the input tables."""

from zonesift.plans.archive_sql import FILE_LINKS

NUMBERED_ROWS = """
SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY row_no) - 1 AS place,
       count(*) OVER (PARTITION BY file_url) AS total_rows
FROM (SELECT DISTINCT ON (file_url, row_no) * FROM dns_records)
"""

_ROW_SPAN = (
    "count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no"
)

INGESTED_FILES = f"""
SELECT file_url, if(count(row_no) > 0, 'ingested', 'missing') AS status, count(DISTINCT row_no) AS total_rows,
       (total_rows + 8191) // 8192 AS chunk_count
FROM ({FILE_LINKS}) LEFT JOIN dns_records USING (file_url) GROUP BY file_url
"""

ONE_DAY_CHUNKS = f"""
SELECT file_url, format, place // 8192 + 1 AS chunk_no, {_ROW_SPAN}
FROM ({NUMBERED_ROWS}), (VALUES ('parquet'), ('csv')) formats(format)
WHERE file_url IN (SELECT file_url FROM ({FILE_LINKS}) WHERE source IN ('source=test', 'source=xa')
                   AND year LIKE '%2024' AND month LIKE '%12' AND day = 'day=29')
GROUP BY ALL
"""

FIRST_DAYS_FILES = f"""
SELECT DISTINCT file_url, total_rows, 1::BIGINT AS chunk_count, 9223372036854775807 AS chunksize
FROM ({NUMBERED_ROWS}) WHERE file_url IN (SELECT file_url FROM ({FILE_LINKS}) listed WHERE listed.place <= 2)
"""

THOUSAND_ROW_CHUNKS = f"""
SELECT file_url, place // 1000 + 1 AS chunk_no, {_ROW_SPAN}, first(query_name ORDER BY row_no) AS first_query_name,
       total_rows, (total_rows + 999) // 1000 AS chunk_count
FROM ({NUMBERED_ROWS}) GROUP BY ALL
"""

CSV_CHUNK_STATS = f"""
SELECT file_url, place // 8192 + 1 AS chunk_no, count(*) AS row_count, count(nullif(txt_text, '')) AS txt_rows,
       coalesce(sum(length(txt_text)), 0)::BIGINT AS txt_chars, max(soa_serial) AS max_soa_serial
FROM ({NUMBERED_ROWS}) GROUP BY ALL
"""

CSV_RECORDS = """
SELECT DISTINCT file_url, row_no, nullif(query_name, '') AS query_name, timestamp_ms, status_code,
       nullif(ip4_address, '') AS ip4_address, nullif(txt_text, '') AS txt_text, soa_serial
FROM dns_records
"""
