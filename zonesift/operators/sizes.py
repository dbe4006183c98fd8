"""Table size metrics in rows and bytes, collected by the job that materializes the table where possible."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from zonesift.sources.files import ensure_checkpoint_dir, glob_escaped

# In memory, every value occupies a slot of this size. Strings and arrays also store variable-length data.
SLOT_BYTES = 8


@dataclass(frozen=True)
class Size:
    """A table's row count and in-memory size in bytes, or upper bounds on both."""

    rows: int
    bytes: int

    def __add__(self, other: "Size") -> "Size":
        return Size(self.rows + other.rows, self.bytes + other.bytes)

    def __mul__(self, factor: int) -> "Size":
        return Size(self.rows * factor, self.bytes * factor)

    def wider(self, factor: int) -> "Size":
        """Return a size with the same row count and the bytes scaled by ``factor``."""
        return Size(self.rows, self.bytes * factor)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _variable_size_terms(expr: str, dtype: DataType) -> list[str]:
    """Return SQL terms that sum to the bytes ``expr`` uses beyond its fixed slots. Empty for fixed-width types."""
    if isinstance(dtype, StringType | BinaryType):
        return [f"zeroifnull(octet_length({expr}))"]
    if isinstance(dtype, StructType):
        return [
            term
            for field in dtype
            for term in _variable_size_terms(
                f"{expr}.{_quote_identifier(field.name)}", field.dataType
            )
        ]
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _variable_size_terms(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        item_size = " + ".join(
            [
                str(_slot_bytes(dtype.elementType)),
                *_variable_size_terms("element", dtype.elementType),
            ]
        )
        return [
            f"zeroifnull(aggregate({expr}, 0L, (total, element) -> total + {item_size}))"
        ]
    return []


def _slot_bytes(dtype: DataType) -> int:
    return SLOT_BYTES + (
        sum(_slot_bytes(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 0
    )


def get_fixed_row_width(schema: StructType) -> int | None:
    """Return the row width in bytes, or ``None`` if the schema has variable-length fields."""
    return None if _variable_size_terms("row", schema) else _slot_bytes(schema)


def build_size_aggregates(table: DataFrame) -> tuple[Column, Column]:
    """Build the row and byte aggregates for a table's :class:`Size`, to compute alongside other aggregates."""
    terms = (
        term
        for field in table.schema
        for term in _variable_size_terms(_quote_identifier(field.name), field.dataType)
    )
    row_bytes = " + ".join([f"{_slot_bytes(table.schema)}L", *terms])
    return F.expr("count(*) AS rows"), F.expr(f"zeroifnull(sum({row_bytes})) AS bytes")


def measure_size(table: DataFrame) -> Size:
    """Measure a table's size with a separate scan."""
    return Size(*table.agg(*build_size_aggregates(table)).first())


def checkpointed(table: DataFrame) -> tuple[DataFrame, Size]:
    """Checkpoint a table and measure its size in the same pass."""
    ensure_checkpoint_dir(table.sparkSession)
    observation = Observation()
    materialized = table.observe(
        observation, *build_size_aggregates(table)
    ).checkpoint()
    return materialized, Size(**observation.get)


def write_and_measure(
    table: DataFrame, path: str, mode: str | None = None
) -> tuple[DataFrame, Size]:
    """Write a table as Parquet and measure it in the same pass. Return all data at ``path`` and the size added."""
    observation = Observation()
    table.observe(observation, *build_size_aggregates(table)).write.parquet(path, mode)
    return table.sparkSession.read.schema(table.schema).parquet(
        glob_escaped(path)
    ), Size(**observation.get)
