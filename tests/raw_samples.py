"""Test helpers for building raw measurement files, some intentionally corrupt, and reading them without Spark."""

import io

import duckdb
import pyarrow as pa
from pyarrow import parquet

from tests.support import arrow_table, connect
from zonesift.operators.names import NAME_COLUMNS


def url(day: int, name: str = "zone", source: str = "a") -> str:
    return (
        f"https://h.test/source={source}/year=2025/month=01/day={day:02}/{name}.parquet"
    )


def to_parquet_bytes(rows: pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    parquet.write_table(rows, buffer, **options)
    return buffer.getvalue()


def make_query_name_file(*names: str) -> bytes:
    """Build a raw Parquet file containing only a ``query_name`` column."""
    return to_parquet_bytes(pa.table({"query_name": pa.array(names, pa.string())}))


def corrupt_column_chunk(content: bytes, row_group: int, column: int) -> bytes:
    """Overwrite one column chunk so it cannot be decoded, leaving the Parquet footer intact."""
    chunk_metadata = (
        parquet.read_metadata(io.BytesIO(content)).row_group(row_group).column(column)
    )
    start = chunk_metadata.dictionary_page_offset or chunk_metadata.data_page_offset
    length = chunk_metadata.total_compressed_size
    return content[:start] + b"\xff" * length + content[start + length :]


def make_partially_corrupt_file(first_name: str = "0") -> bytes:
    names = [first_name, *map(str, range(1, 20_000))]
    return corrupt_column_chunk(
        to_parquet_bytes(pa.table({"query_name": names}), row_group_size=10_000), 1, 0
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def try_read_parquet(content: bytes | None) -> pa.Table | None:
    """Read Parquet bytes into an Arrow table, or return None if they are unreadable."""
    try:
        return parquet.ParquetFile(io.BytesIO(content or b"")).read()
    except (OSError, pa.ArrowException):
        return None


def names_in(rows: pa.Table) -> set[str]:
    present_columns = [column for column in NAME_COLUMNS if column in rows.column_names]
    values = (
        (column, name)
        for column in present_columns
        for name in rows[column].drop_null().to_pylist()
    )
    return {
        name.rstrip(".") if column == "query_name" else name for column, name in values
    }


def connect_with_query_names(
    data_dir: str, names: set[str]
) -> duckdb.DuckDBPyConnection:
    """Connect DuckDB to the tables in ``data_dir``, replacing ``dns_records`` with one row per name in ``names``."""
    connection = connect(data_dir)
    connection.execute("DROP VIEW dns_records")
    connection.register(
        "dns_records",
        arrow_table("dns_records", [{"cname_name": name} for name in names]),
    )
    return connection
