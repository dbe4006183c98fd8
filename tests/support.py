"""Helpers for building small test DataFrames and comparing Spark results with DuckDB."""

import json
import math
import re
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.plans.detection import RuleTables
from zonesift.sources import schemas
from zonesift.sources.characters import default_char_pairs
from zonesift.sources.files import BatchLog

TABLE_SCHEMAS = {
    "dns_records": schemas.DNS_RECORDS,
    "index_pages": schemas.INDEX_PAGES,
    "whois_lookups": schemas.WHOIS_LOOKUPS,
    "tls_probes": schemas.TLS_PROBES,
    "http_probes": schemas.HTTP_PROBES,
    "domain_verdicts": schemas.DOMAIN_VERDICTS,
    "brand_portfolio": schemas.BRAND_PORTFOLIO,
    "config_lists": schemas.CONFIG_LISTS,
    "suffix_rules": schemas.SUFFIX_RULES,
    "char_pairs": schemas.CHAR_PAIRS,
    "geo_ranges": schemas.GEO_RANGES,
    "raw_files": schemas.RAW_FILES,
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing columns are null). ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same inputs as :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def to_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _normalise_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalise_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(pa_table: pa.Table) -> list[tuple]:
    columns = (
        map(_normalise_value, pa_table[name].to_pylist())
        for name in sorted(pa_table.column_names)
    )
    return sorted(
        zip(*columns),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring order."""
    column_types = [
        {field.name: _normalise_type(field.type) for field in tbl.schema}
        for tbl in (actual, expected)
    ]
    assert (
        column_types[0] == column_types[1]
    ), f"columns differ: {column_types[0].items() ^ column_types[1].items()}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_values_equal, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        actual_reprs = set(map(repr, actual_rows))
        expected_reprs = set(map(repr, expected_rows))
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected_rows)}, of {sorted(column_types[0])}\n"
            f"unexpected: {sorted(actual_reprs - expected_reprs)[:4]}\nmissing: {sorted(expected_reprs - actual_reprs)[:4]}"
        )


def evaluate(
    spark: SparkSession, expression: Column, values: list, schema: str = "x string"
) -> list:
    """Evaluate an expression for each of ``values``, in order. Pass tuples if ``schema`` has multiple columns."""
    rows = [
        (index, *value) if isinstance(value, tuple) else (index, value)
        for index, value in enumerate(values)
    ]
    results = (
        table(spark, f"place int, {schema}", rows).select("place", expression).collect()
    )
    return [result for _, result in sorted(results)]


def suffix_rules(spark: SparkSession, *rules: str) -> DataFrame:
    """Build a DataFrame of public suffix rules from rule strings."""
    return table(spark, "rule_text string", [(rule,) for rule in rules])


def make_rule_tables(
    spark: SparkSession, watch_list: list[str], keywords: tuple[str, ...] = ("login",)
) -> RuleTables:
    """Build rule tables for a watch list, using the default character pairs and a few common suffixes."""
    entries = (
        [("domains", name) for name in watch_list]
        + [("keywords", word) for word in keywords]
        + [("tlds", ".tk")]
    )
    return RuleTables(
        table(spark, "config_lists", entries),
        default_char_pairs(spark),
        suffix_rules(spark, "com", "net", "org", "tk", "test"),
    )


def load_tables[Tables](
    spark: SparkSession, data_dir, tables_cls: type[Tables]
) -> Tables:
    """Load ``RuleTables`` or ``Evidence``, reading each field from the table of the same name in ``data_dir``."""
    return tables_cls(
        *(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
            for name in tables_cls._fields
        )
    )


@contextmanager
def setting(spark: SparkSession, key: str, value):
    """Temporarily set a Spark config. It is unset on exit, so only use keys the test session leaves unset."""
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def names(spark: SparkSession, *domains: str) -> DataFrame:
    """Build a single-column DataFrame of domain names."""
    return table(spark, "domain string", [(domain,) for domain in domains])


def read_json_lines(folder) -> list[dict]:
    """Read all records from a directory of JSON Lines files."""
    return [
        json.loads(line)
        for part in sorted(Path(folder).glob("*.json"))
        for line in part.read_bytes().splitlines()
    ]


@contextmanager
def stopping_before_commit_to(table_name: str):
    """Simulate a crash after a batch is written to the given table but before it is committed."""
    original_create_marker = BatchLog._create_marker

    def fail_on_commit(batch_log: BatchLog, path: str) -> None:
        if f"/{table_name}/commits/" in path:
            raise InterruptedError
        original_create_marker(batch_log, path)

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises((InterruptedError, StreamingQueryException)),
    ):
        patch.setattr(BatchLog, "_create_marker", fail_on_commit)
        yield


def get_executed_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final physical plan."""
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        df.collect()
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def get_plan_below_shuffles(plan: str) -> str:
    """Return the physical plan lines nested under a shuffle exchange."""
    lines, shuffle_depth = [], math.inf
    for line in plan.splitlines():
        depth = len(re.match("[ :+-]*", line)[0])
        if depth > shuffle_depth:
            lines.append(line)
        else:
            shuffle_depth = depth if line[depth:].startswith("Exchange") else math.inf
    return "\n".join(lines)
