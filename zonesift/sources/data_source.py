"""A Spark data source for raw measurement files and chunk stores, whose schemas no built-in reader can reconcile::

    spark.read.format("measurements").option("columns", "query_name,file_date").load(path).where("file_date = ...")

``columns`` selects from the measurement columns and the partition columns ``source`` and ``file_date``, which are
parsed from each file's URL. Only selected columns are decoded. Partition filters are pushed down, so files from other
sources or dates are never opened. Chunk store files are discovered through the manifest index, without listing their
directories. Files are assigned to tasks by row group and are not opened on the driver. ``path`` must be a full URI.

Spark 4.1 caches one partition plan per ``load`` and reuses it even if the filters change. Call ``load`` again for each
filter, or use :func:`zonesift.sources.measurements.read_measurements`, which does this for you.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    StringStartsWith,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.operators.chunking import ROWS_PER_TASK
from zonesift.sources import schemas
from zonesift.sources.files import arrow_path
from zonesift.sources.raw_parquet import FileSplit, Place, read_split
from zonesift.sources.schemas import BEGUN_FOLDER, INDEX_FOLDER, INDEX_MARKER

FORMAT = "measurements"
# Estimated raw row size, used before the footer is read, and the cost of opening a file, expressed in rows.
BYTES_PER_ROW, ROWS_PER_OPENING = 64, 2000
# Spark's directory name placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REGISTERED_CONF = "spark.zonesift.sourceRegistered"
_COMPARISONS = {
    EqualTo: operator.eq,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    In: lambda value, values: value in values,
    StringStartsWith: str.startswith,
}


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    if not spark.conf.get(_REGISTERED_CONF, None):
        spark.dataSource.register(MeasurementSource)
        spark.conf.set(_REGISTERED_CONF, True)


def get_index_partition_path(partition_key: Place) -> str:
    """Return the relative path of the manifest index partition for a source and date."""
    values = (
        NULL_PARTITION if value is None else quote(str(value), safe="")
        for value in partition_key
    )
    return "/".join(f"{name}={value}" for name, value in zip(Place._fields, values))


def list_parquet_files(
    uri: str, dir_filter: Callable[[str], bool] = lambda folder: True
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of the file at ``uri``, or of each non-hidden Parquet file under it."""
    file_system, root = arrow_path(uri)
    if (root_info := file_system.get_file_info(root)).is_file:
        yield uri, root_info.size
        return
    for entry in sorted(
        file_system.get_file_info(fs.FileSelector(root)), key=lambda entry: entry.path
    ):
        name = entry.base_name
        path = f"{uri}/{entry.base_name}"
        if name.startswith(("_", ".")):
            continue
        if entry.is_file and name.endswith(".parquet"):
            yield path, entry.size
        elif not entry.is_file and dir_filter(f"{path}/"):
            yield from list_parquet_files(path, dir_filter)


class MeasurementSource(DataSource):
    """Data source with options ``columns`` (default: all), ``tasks`` (parallelism) and ``rows_per_task`` (maximum)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        columns = self.options.get("columns")
        return schemas.build_measurement_schema(
            columns and [name.strip() for name in columns.split(",")], with_place=True
        )

    def reader(self, schema: StructType) -> "MeasurementReader":
        tasks = int(self.options.get("tasks", 1))
        rows_per_task = int(self.options.get("rows_per_task", ROWS_PER_TASK))
        return MeasurementReader(
            self.options["path"].rstrip("/"),
            to_arrow_schema(schema),
            tasks,
            rows_per_task,
        )


class MeasurementReader(DataSourceReader):
    """Plans and reads the input partitions of a single scan."""

    def __init__(
        self,
        root: str,
        schema: pa.Schema,
        tasks: int = 1,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self._root = root
        self._schema = schema
        self._tasks = tasks
        self._rows_per_task = rows_per_task
        self._filters: dict[str, list[Filter]] = {name: [] for name in Place._fields}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if (
                type(condition) in (*_COMPARISONS, IsNull, IsNotNull)
                and condition.attribute[0] in self._filters
            ):
                self._filters[condition.attribute[0]].append(condition)
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        """Split large files and bin-pack small ones into input partitions of roughly equal size."""
        file_system, root = arrow_path(self._root)
        is_chunk_store = (
            file_system.get_file_info(f"{root}/{BEGUN_FOLDER}").type
            == fs.FileType.Directory
        )
        files = self._indexed_files() if is_chunk_store else self._loose_files()
        total_cost = sum(
            row_count + ROWS_PER_OPENING for _, row_count in files.values()
        )
        target_cost = min(math.ceil(total_cost / self._tasks), self._rows_per_task)

        split_groups, current_cost = [], math.inf
        for path, (file_url, row_count) in files.items():
            split_count = max(math.ceil(row_count / target_cost), 1)
            for split_index in range(split_count):
                if current_cost + row_count / split_count > target_cost:
                    split_groups.append([])
                    current_cost = 0
                split_groups[-1].append(
                    (path, file_url, is_chunk_store, split_index, split_count)
                )
                current_cost += row_count / split_count + ROWS_PER_OPENING
        return list(map(InputPartition, split_groups or [[]]))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            yield from read_split(FileSplit(*split), self._schema, self._is_wanted)

    def _admits(self, column: str, value: str | date | None) -> bool:
        def matches_filter(condition: Filter) -> bool:
            if value is None or isinstance(condition, IsNull):
                return value is None and isinstance(condition, IsNull)
            return isinstance(condition, IsNotNull) or _COMPARISONS[type(condition)](
                value, condition.value
            )

        return all(map(matches_filter, self._filters[column]))

    def _is_wanted(self, partition_key: Place) -> bool:
        return all(map(self._admits, Place._fields, partition_key))

    def _loose_files(self) -> dict[str, tuple[str, int]]:
        """List raw files, using paths as URLs. Don't prune on missing partition values; subdirectories may set them."""

        def may_contain_matches(folder: str) -> bool:
            return all(
                self._admits(*pair)
                for pair in zip(Place._fields, Place.of(folder))
                if pair[1]
            )

        return {
            path: (path, size // BYTES_PER_ROW)
            for path, size in list_parquet_files(self._root, may_contain_matches)
            if size
        }

    def _indexed_files(self) -> dict[str, tuple[str, int]]:
        """Return the directory, URL and row count of each file in the index partitions that match the filters."""
        file_system, index_path = arrow_path(f"{self._root}/{INDEX_FOLDER}")
        if not file_system.get_file_info(f"{index_path}/{INDEX_MARKER}").is_file:
            raise FileNotFoundError(
                f"The store at {self._root} has no index; opening it as a ChunkStore builds one"
            )

        def list_entries(folders: list[str]) -> list[fs.FileInfo]:
            entries = (
                entry
                for folder in folders
                for entry in file_system.get_file_info(fs.FileSelector(folder))
            )
            return [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]

        folders = [index_path]
        for column, parse in zip(Place._fields, (unquote, date.fromisoformat)):
            raw_values = (
                (entry.path, entry.base_name.removeprefix(f"{column}="))
                for entry in list_entries(folders)
            )
            parsed_values = (
                (path, None if value == NULL_PARTITION else parse(value))
                for path, value in raw_values
            )
            folders = [
                path for path, value in parsed_values if self._admits(column, value)
            ]

        files = {}
        for index_file in list_entries(folders):
            with parquet.ParquetFile(index_file.path, filesystem=file_system) as file:
                for entry in file.read(
                    ["folder", "file_url", "format", "total_rows"], use_threads=False
                ).to_pylist():
                    if entry["format"] == "parquet":
                        files[f"{self._root}/{entry['folder']}"] = (
                            entry["file_url"],
                            entry["total_rows"],
                        )
        return dict(sorted(files.items()))
