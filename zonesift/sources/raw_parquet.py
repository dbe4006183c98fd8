"""Decode measurement files in Spark tasks and handle schema drift by casting columns to the table schema.

A file that cannot be decoded raises :class:`UnreadableFile`, which is not retryable. Storage failures raise other
exceptions, so Spark retries the task and a valid file is never reported as corrupt.
"""

import json
import math
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import parquet

from zonesift.operators.chunking import DEFAULT_CHUNK_SIZE
from zonesift.sources.files import arrow_path
from zonesift.sources.schemas import (
    DATE_PARTITION_PATTERN,
    MANIFEST_NAMES,
    RAW_COLUMN_NAMES,
    ROW_KEY,
    SOURCE_PARTITION_PATTERN,
)

_TICKS_PER_MILLISECOND = {"ms": 1, "us": 1_000, "ns": 1_000_000}


class UnreadableFile(ValueError):
    """Raised when a file is missing or is not valid Parquet."""


class StorageReadError(RuntimeError):
    """Raised when a storage read fails. The file itself may still be valid."""


class _ReadErrorStream:
    """Stream wrapper that distinguishes failed reads from corrupt pages, since Arrow raises ``OSError`` for both."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def __getattr__(self, name: str):
        return getattr(self._stream, name)

    def read_buffer(self, size: int) -> pa.Buffer:
        try:
            return self._stream.read_buffer(size)
        except OSError as error:
            raise StorageReadError(error) from error

    read = read_buffer


@contextmanager
def _translate_decode_errors() -> Iterator[None]:
    try:
        yield
    except MemoryError:
        raise
    except (OSError, ValueError, pa.ArrowException) as error:
        raise UnreadableFile(str(error).strip() or type(error).__name__) from error


@contextmanager
def opened(source: str | bytes | None) -> Iterator[parquet.ParquetFile]:
    """Open a Parquet file from a path or from in-memory bytes."""
    if isinstance(source, str):
        file_system, path = arrow_path(source)
        try:
            stream = pa.PythonFile(
                _ReadErrorStream(file_system.open_input_file(path)), "r"
            )
        except FileNotFoundError as error:
            raise UnreadableFile(str(error)) from error
    else:
        stream = pa.BufferReader(source or b"")
    with stream:
        with _translate_decode_errors():
            file = parquet.ParquetFile(stream, pre_buffer=False)
        yield file


def read_row_range(
    file: parquet.ParquetFile,
    start: int,
    stop: int,
    columns: Collection[str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield validated batches for the rows in ``[start, stop)``, reading only the overlapping row groups."""
    offset = 0
    with _translate_decode_errors():
        for group in range(file.num_row_groups):
            group_end = offset + file.metadata.row_group(group).num_rows
            if offset < stop and group_end > start:
                for batch in file.iter_batches(
                    DEFAULT_CHUNK_SIZE, [group], columns, use_threads=False
                ):
                    if offset + len(batch) > start:
                        batch.validate(full=True)
                        yield batch[max(start - offset, 0) : stop - offset]
                    offset += len(batch)
                    if offset >= stop:
                        break
                if offset < min(stop, group_end):
                    raise ValueError("The file has fewer rows than its footer says")
            offset = group_end


def read_manifest_text(folder: str, file_format: str = "parquet") -> str | None:
    """Read the manifest in a stored file's directory, or return ``None`` if it does not exist yet."""
    file_system, path = arrow_path(folder)
    try:
        with file_system.open_input_stream(
            f"{path}/{MANIFEST_NAMES[file_format]}"
        ) as stream:
            return stream.read().decode()
    except FileNotFoundError:
        return None


class Place(NamedTuple):
    """Source and date partition values parsed from a URL. A missing value or invalid date is ``None``."""

    source: str | None
    file_date: date | None

    @classmethod
    def of(cls, url: str | None) -> "Place":
        source_match = re.search(SOURCE_PARTITION_PATTERN, url or "")
        date_match = re.search(DATE_PARTITION_PATTERN, url or "")
        try:
            return cls(
                source_match and source_match[1],
                date_match and date(*map(int, date_match.groups())),
            )
        except ValueError:
            return cls(source_match and source_match[1], None)


class FileSplit(NamedTuple):
    """Split number ``piece`` of a file's ``pieces`` splits, covering the row groups that start in its row range.

    This lets a large file be distributed across tasks before it is opened. In a chunk store, ``path`` is the file's
    directory.
    """

    path: str
    file_url: str
    in_store: bool
    piece: int
    pieces: int

    def share(self, total_rows: int) -> range:
        """Return the row range in which this split's row groups may start."""
        return range(
            self.piece * total_rows // self.pieces,
            (self.piece + 1) * total_rows // self.pieces,
        )


def align_to_row_groups(
    file: parquet.ParquetFile, row_range: range, first_row_no: int = 0
) -> tuple[int, int]:
    """Return the bounds of the row groups starting in ``row_range``, for a file that begins at ``first_row_no``."""
    boundaries = np.cumsum(
        [
            0,
            *(
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            ),
        ]
    )
    indices = np.searchsorted(
        boundaries, [row_range.start - first_row_no, row_range.stop - first_row_no]
    )
    return tuple(boundaries.take(indices, mode="clip").tolist())


def read_split(
    piece: FileSplit,
    schema: pa.Schema,
    partition_filter: Callable[[Place], bool] = lambda partition: True,
) -> Iterator[pa.RecordBatch]:
    """Read a file split, decoding only the table and partition (:class:`Place`) columns in ``schema``.

    In a chunk store, the manifest records whether a file is raw, and a file without a manifest yields no rows. Any
    other file is treated as raw unless it has both key columns.
    """
    if not piece.in_store:
        with opened(piece.path) as file:
            yield from _read_table_rows(
                file,
                piece.file_url,
                0,
                piece.share(file.metadata.num_rows),
                schema,
                partition_filter,
            )
    elif manifest_text := read_manifest_text(piece.path):
        manifest = json.loads(manifest_text)
        row_range = piece.share(manifest["total_rows"])
        chunk_size = manifest["chunksize"]
        is_raw = manifest.get("is_raw")
        for chunk in range(
            row_range.start // chunk_size, -(-row_range.stop // chunk_size)
        ):
            with opened(f"{piece.path}/{chunk + 1}.parquet") as file:
                yield from _read_table_rows(
                    file,
                    piece.file_url,
                    chunk * chunk_size,
                    row_range,
                    schema,
                    partition_filter,
                    is_raw,
                )


def _read_table_rows(
    file: parquet.ParquetFile,
    file_url: str,
    first_row_no: int,
    row_range: range,
    schema: pa.Schema,
    partition_filter: Callable[[Place], bool],
    is_raw: bool = False,
) -> Iterator[pa.RecordBatch]:
    file_columns = set(file.schema_arrow.names)
    column_mapping = {
        name: name if name in file_columns else RAW_COLUMN_NAMES.get(name)
        for name in schema.names
    }
    if is_raw := is_raw or not file_columns.issuperset(ROW_KEY):
        if not partition_filter(Place.of(file_url)):
            return
        file_columns -= set(ROW_KEY)
    elif set(Place._fields) & set(schema.names):
        column_mapping["file_url"] = "file_url"

    column_mapping = {
        name: source
        for name, source in column_mapping.items()
        if source in file_columns
    }
    start, stop = align_to_row_groups(file, row_range, first_row_no)
    next_row_no = first_row_no + start
    for input_batch in read_row_range(file, start, stop, list(column_mapping.values())):
        arrays = {
            name: input_batch[input_batch.schema.names.index(source)]
            for name, source in column_mapping.items()
        }
        if "file_url" in arrays:
            urls = cast_array(arrays["file_url"], pa.utf8()).dictionary_encode(
                null_encoding="encode"
            )
        else:
            urls = pa.DictionaryArray.from_arrays(
                np.zeros(len(input_batch), np.int32), [file_url]
            )
        if is_raw:
            arrays["row_no"] = pa.array(
                np.arange(next_row_no, next_row_no + len(input_batch))
            )
        next_row_no += len(input_batch)

        partitions = list(map(Place.of, urls.dictionary.to_pylist()))
        url_columns = {
            "file_url": urls.dictionary,
            **dict(zip(Place._fields, map(pa.array, zip(*partitions)))),
        }
        arrays |= {
            name: array.take(urls.indices)
            for name, array in url_columns.items()
            if name in schema.names
        }
        nulls = pa.nulls(len(input_batch))
        batch = pa.record_batch(
            [cast_array(arrays.get(field.name, nulls), field.type) for field in schema],
            schema,
        )
        partition_mask = pa.array(map(partition_filter, partitions), pa.bool_())
        yield (
            batch.filter(partition_mask.take(urls.indices))
            if partition_mask.false_count
            else batch
        )


def cast_array(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast a raw column to its type in the table schema. Values that cannot be cast become null.

    Timestamps are floored to epoch milliseconds, and naive timestamps are treated as UTC. Whole numbers are preserved
    whether stored as integers, floats or decimal strings. JSON and UUID values are treated as strings.
    """
    if values.type == target:
        return values
    if values.null_count == len(values):
        return pa.nulls(len(values), target)
    if pa.types.is_dictionary(values.type):
        return cast_array(values.dictionary, target).take(values.indices)
    if isinstance(values.type, pa.UuidType):
        return cast_array(
            pa.array([value and str(value) for value in values.to_pylist()]), target
        )
    if isinstance(values.type, pa.BaseExtensionType):
        return cast_array(values.storage, target)
    if pa.types.is_float16(values.type):
        return cast_array(values.cast(pa.float32()), target)
    if pa.types.is_timestamp(values.type):
        ticks = values.cast(pa.int64()).fill_null(0).to_numpy()
        is_null = values.is_null().to_numpy(zero_copy_only=False)
        return cast_array(
            pa.array(ticks // _TICKS_PER_MILLISECOND[values.type.unit], mask=is_null),
            target,
        )
    if pa.types.is_nested(values.type) or pa.types.is_temporal(values.type):
        return pa.nulls(len(values), target)
    try:
        encoded = values.dictionary_encode()
    except pa.ArrowNotImplementedError:
        return pa.array(
            [_cast_value(value, target) for value in values.to_pylist()], target
        )
    return pa.array(
        [_cast_value(value, target) for value in encoded.dictionary.to_pylist()], target
    ).take(encoded.indices)


def _cast_value(value: object, target: pa.DataType) -> str | int | float | None:
    try:
        if isinstance(value, bytes):
            value = value.decode()
        if isinstance(value, str) and pa.types.is_string(target):
            return value
        if pa.types.is_floating(target):
            number = float(value)
            return (
                None
                if math.isfinite(number)
                and abs(number) > float(np.finfo(np.float32).max)
                else number
            )
        if isinstance(value, str):
            value = int(re.fullmatch(r"([+-]?[0-9]+)(?:\.0*)?", value)[1])
        if isinstance(value, bool) or value != int(value):
            return None
    except (TypeError, ValueError, OverflowError):
        return None
    if pa.types.is_string(target):
        return str(int(value))
    return (
        int(value)
        if -(2 ** (target.bit_width - 1)) <= value < 2 ** (target.bit_width - 1)
        else None
    )
