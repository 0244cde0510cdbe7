"""List, read and write files on executors.

A *files DataFrame* has a relative ``path`` and either the file's ``content`` or, in a listing, its
``uri`` and ``n_bytes``. Every reader accepts both forms. A listing lets jobs filter files by name
and open only those selected, regardless of size; Spark's ``binaryFile`` source would load them all,
is limited to 2 GiB per file and skips names that start with a dot or an underscore.

A file with an unsupported path, such as one that is too long or contains ``..``, is stored in the
``.renamed`` folder under a hash of the path, next to a sidecar file containing the original path.
Listings return the original path.
"""

import hashlib
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimbook import storage
from claimbook.operators.joins import lookup
from claimbook.session import get_task_count

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_BUFFER_BYTES = 8 << 20
_RENAMED = ".renamed"
_NOTE_SUFFIX = ".path"
_HASHED_NAME = re.compile(r"[0-9a-f]{64}(\.path)?")
_MOST_PATHS_IN_FILTER = 2000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "uri": pa.string(),
        "is_file": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


class StorageError(Exception):
    """A storage system failure. Unlike a corrupt file, this warrants retrying the task."""


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path, uri, n_bytes, modified_ns`` for all files under ``root``.

    Subfolders are listed in parallel. The listing is materialized so that Spark has size
    statistics, and so that a job and its retried tasks see the same files even as new ones arrive.
    """
    return storage.materialize(list_files_lazily(spark, root), "listing")


def list_files_lazily(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`list_files`, but list the folder again each time the result is evaluated."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"Input folder not found: {root}")
    root = storage.qualify_path(spark, root).rstrip("/")

    def expand_entries(entries: DataFrame, recursive: bool) -> DataFrame:
        return entries.mapInArrow(
            lambda batches: _expand_folders(batches, root, recursive), entries.schema
        )

    root_entry = pa.Table.from_pylist([{"path": "", "is_file": False}], _ENTRY_SCHEMA)
    top_level = expand_entries(spark.createDataFrame(root_entry), recursive=False)
    entries = expand_entries(
        top_level.repartition(get_task_count(spark), "path"), recursive=True
    )
    return entries.filter("is_file").drop("is_file")


def filter_paths(files: DataFrame, paths: DataFrame, keep: bool) -> DataFrame:
    """Keep or exclude the files at ``paths``, without shuffling file contents.

    A short path list becomes a pushed-down filter; a longer one uses a size-aware lookup join.
    """
    path_list = [
        row.path
        for row in paths.select("path").limit(_MOST_PATHS_IN_FILTER + 1).collect()
    ]
    if len(path_list) > _MOST_PATHS_IN_FILTER:
        return lookup(
            files, paths.select("path"), ["path"], "left_semi" if keep else "left_anti"
        )
    return files.filter(
        col("path").isin(path_list) if keep else ~col("path").isin(path_list)
    )


def is_safe_relative_path(path: str) -> bool:
    """Return whether a relative path is unambiguous and cannot escape its root folder."""
    return "\0" not in path and not {"", ".", "..", _RENAMED} & set(path.split("/"))


def write_files(files: DataFrame, root: str) -> str:
    """Write each file's ``content`` to ``<root>/<path>`` and return the qualified ``root``."""
    root = storage.qualify_path(files.sparkSession, root)
    file_system, folder = _resolve_file_system(root)
    file_system.create_dir(folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with create_file(root, file["path"]) as target:
                    target.write(file["content"])
            yield batch.select(["path"])

    written_paths = files.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return root


@contextmanager
def open_file(file: Mapping) -> Iterator[BinaryIO]:
    """Open one row of a files DataFrame as a seekable binary stream, from within a task."""
    if "content" in file:
        yield io.BytesIO(file["content"])
        return
    file_system, path = _resolve_file_system(file["uri"])
    with file_system.open_input_file(path) as source:
        if source.size() <= _READ_BUFFER_BYTES:
            yield io.BytesIO(source.read())
        else:
            yield io.BufferedReader(_StoredFile(source), _READ_BUFFER_BYTES)


@contextmanager
def create_file(root: str, path: str) -> Iterator[BinaryIO]:
    """Write ``<root>/<path>`` from a task, staging it in ``<root>.unfinished`` until complete."""
    file_system, base = _resolve_file_system(root.rstrip("/"))
    staging_path = f"{base}.unfinished/{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(staging_path))
    stream = file_system.open_output_stream(staging_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(staging_path)
        raise
    if is_safe_relative_path(path):
        # The file system may still reject a long path or a file/folder name collision.
        with suppress(OSError):
            file_system.create_dir(posixpath.dirname(f"{base}/{path}"))
            file_system.move(staging_path, f"{base}/{path}")
            return
    hashed_path = f"{base}/{_RENAMED}/{hashlib.sha256(path.encode()).hexdigest()}"
    file_system.create_dir(posixpath.dirname(hashed_path))
    with file_system.open_output_stream(hashed_path + _NOTE_SUFFIX) as sidecar:
        sidecar.write(path.encode())
    file_system.move(staging_path, hashed_path)


class _StoredFile(io.RawIOBase):
    """A reader that raises :class:`StorageError` to distinguish read failures from corrupt data."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._source.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _expand_folders(
    batches: Iterable[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and replace each folder with its entries."""
    file_system, base = _resolve_file_system(root)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for folder in (
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            selector = FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive)
            infos = file_system.get_file_info(selector)
            entries = (
                _build_listing_entry(
                    file_system, info, info.path[len(base) + 1 :], root
                )
                for info in infos
            )
            yield pa.RecordBatch.from_pylist(list(filter(None, entries)), _ENTRY_SCHEMA)


def _build_listing_entry(
    file_system: FileSystem, info: FileInfo, stored_path: str, root: str
) -> dict | None:
    path = stored_path
    if stored_path.startswith(f"{_RENAMED}/") and _HASHED_NAME.fullmatch(
        info.base_name
    ):
        if stored_path.endswith(_NOTE_SUFFIX):
            return None
        with file_system.open_input_stream(info.path + _NOTE_SUFFIX) as sidecar:
            path = sidecar.read().decode()
    return {
        "path": path,
        "uri": f"{root}/{stored_path}",
        "is_file": info.is_file,
        "n_bytes": info.size,
        "modified_ns": info.mtime_ns,
    }


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    file_system, container = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return file_system, container.rstrip("/") + path
