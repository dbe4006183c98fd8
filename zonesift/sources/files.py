"""Storage for intermediate results and persistent state that tolerates executor loss and interrupted runs."""

import logging
import os
import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "ZONESIFT_SCRATCH_DIR"
# By default, Spark would launch one listing task per directory in a store.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit to avoid affecting other jobs in the session."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure that a checkpoint directory shared by all executors is configured, and return its path.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it is optional and falls back to the
    ``ZONESIFT_SCRATCH_DIR`` environment variable, then to a directory under Spark's warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can read and write"
            )
        checkpoint_dir = (
            os.environ.get(SCRATCH_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/zonesift/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path on any storage Spark can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, location = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(location) or ()
    )


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class BatchLog:
    """A commit log that tracks a persistent table's directories, so each date or micro-batch is applied exactly once.

    A job writes a batch to a new directory under ``data``, then commits it by creating an empty marker file of the same
    name under ``commits``. Nothing is overwritten or deleted, so readers see a consistent table even if a run is
    interrupted. Concurrent writers are not supported.

    Commit names have the form ``SEQUENCE_KIND_ATTEMPT_BATCH``. The kind is ``rows`` for an append, ``table`` for a
    full replacement, and ``mergeN`` for a compaction that replaces the newest N parts.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._table = table_path
        self._known: list[str] = []

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [
            name.split("_", 3)[3]
            for name in self._commits()
            if not name.split("_")[1].startswith("merge")
        ]

    def folders(self, batch_ids: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the current snapshot, optionally restricted to ``batch_ids``."""
        selected = (
            name
            for name in self._current()
            if batch_ids is None or name.split("_", 3)[3] in batch_ids
        )
        return [glob_escaped(f"{self._table}/data/{name}") for name in selected]

    def unused_folders(self) -> list[str]:
        """Return uncommitted and superseded data directories, which a retention policy may delete between runs."""
        active_parts = set(self._current())
        data_paths = glob_paths(self._spark, f"{glob_escaped(self._table)}/data/*")
        return [
            path for path in data_paths if posixpath.basename(path) not in active_parts
        ]

    def commit(
        self, batch_id: str, replaces_table: bool = False
    ) -> AbstractContextManager[str]:
        """Return a context manager that yields a new directory for the batch and commits it on success."""
        return self._committing("table" if replaces_table else "rows", batch_id)

    def merge(self, part_count: int) -> AbstractContextManager[str]:
        """Return a context manager yielding a directory that replaces the newest ``part_count`` parts on success."""
        return self._committing(f"merge{part_count}", "of-merged-parts")

    @contextmanager
    def _committing(self, kind: str, batch_id: str) -> Iterator[str]:
        name = f"{len(self._commits()):010}_{kind}_{uuid.uuid4().hex}_{batch_id}"
        yield f"{self._table}/data/{name}"
        self._create_marker(f"{self._table}/commits/{name}")
        log.info("%s took batch %s", self._table, batch_id)

    def _create_marker(self, path: str) -> None:
        file_system, marker = resolve_hadoop_path(self._spark, path)
        file_system.create(marker, False).close()

    def _commits(self) -> list[str]:
        """Return all commits. They are immutable and numbered consecutively, so later calls fetch only new ones."""
        while True:
            pattern = f"{len(self._known):010}_*" if self._known else "*"
            new_markers = glob_paths(
                self._spark, f"{glob_escaped(self._table)}/commits/{pattern}"
            )
            if not new_markers:
                return self._known
            self._known += map(posixpath.basename, new_markers)

    def _current(self) -> list[str]:
        parts = []
        for name in self._commits():
            kind = name.split("_")[1]
            replaced_count = (
                int(kind.removeprefix("merge"))
                if kind.startswith("merge")
                else len(parts) * (kind == "table")
            )
            parts[len(parts) - replaced_count :] = [name]
        return parts


def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`resolve_hadoop_path`, for use inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@="))


@contextmanager
def atomic_output(
    file_system: fs.FileSystem, path: str, run_token: str
) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file that is renamed to ``path`` on success, making task retries safe.

    Use this for files that need specific names, which Spark's writers do not support.
    """
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{run_token}-{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def remove_orphaned_temp_files(
    file_system: fs.FileSystem, folder: str, run_token: str
) -> None:
    """Delete temporary files left by lost executors during this run. Files from other runs are not affected."""
    for entry in file_system.get_file_info(fs.FileSelector(folder)):
        if entry.base_name.startswith(f".draft-{run_token}-"):
            with suppress(FileNotFoundError):
                file_system.delete_file(entry.path)
