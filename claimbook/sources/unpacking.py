"""ZIP decompression and stream splitting, the two ingestion steps with no Spark built-in.

Tasks stream each file in bounded memory and emit blocks of complete records. Decoding, record and
field parsing, and all downstream steps are Spark expressions (see ``csv_files``).
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from claimbook import storage
from claimbook.functions.csv_text import QUOTED_FIELD, RECORD
from claimbook.functions.text import LATIN_1, UTF_8
from claimbook.session import get_task_count
from claimbook.sources.files import create_file, open_file

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
LARGE_FILE_BYTES = 4 << 20
LONGEST_RECORD_BYTES = 64 << 20

_ROWS_PER_BATCH = 32
_FILES_WORTH_A_JOB = 32
_QUOTED_FIELD = re.compile(f"({QUOTED_FIELD})".encode())
_FIRST_RECORD = re.compile(RECORD.encode())
_BLOCKS = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "error": pa.string(),
        "encoding": pa.string(),
        "header": pa.binary(),
        "records_before": pa.int64(),
        "body": pa.binary(),
    }
)
_MEMBERS = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "error": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported ZIPs.
_DAMAGE = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

FileReader = Callable[[Mapping], Iterator[dict]]
MemberReader = Callable[[BinaryIO, Mapping], Iterator[dict]]


def read_csv_blocks(files: DataFrame) -> DataFrame:
    """Split each CSV file into one or more blocks of complete records.

    A block has the file's ``path``, ``encoding`` and ``header`` record, its own bytes as ``body``,
    and the number of data records in preceding blocks as ``records_before``.

    If a record exceeds :data:`LONGEST_RECORD_BYTES`, for example after an unclosed quote, the rest
    of the file is skipped and a final empty block reports the ``error``.
    """
    return _read_and_repartition_blocks(files, _read_csv_file)


def read_zip_blocks(archives: DataFrame) -> DataFrame:
    """Like :func:`read_csv_blocks`, but for each top-level CSV ``member`` of each ZIP.

    An archive with no such members produces one row with a null ``member``. So does an archive
    that can't be fully decompressed, with the reason in ``error``.
    """
    return _read_and_repartition_blocks(
        archives, partial(_read_archive, read_member=_split_into_blocks)
    )


def read_zip_headers(archives: DataFrame) -> DataFrame:
    """Like :func:`read_zip_blocks`, but return one row per member, with a null ``body``."""
    read_file = partial(_read_archive, read_member=_read_header)
    return _map_files(_repartition_files(archives), read_file, _BLOCKS)


def read_first_records(spark: SparkSession, uris: list[str]) -> dict[str, bytes | None]:
    """Read each UTF-8 file's first record, on the driver for a few files or else on executors."""
    if len(uris) <= _FILES_WORTH_A_JOB:
        rows = [
            row for uri in uris for row in _read_first_record({"path": uri, "uri": uri})
        ]
    else:
        files = spark.createDataFrame(pa.table({"path": uris, "uri": uris}))
        partitioned = files.repartition(get_task_count(spark))
        rows = _map_files(partitioned, _read_first_record, _BLOCKS).collect()
    return {row["path"]: row["header"] for row in rows}


def unpack_members(archives: DataFrame, root: str) -> DataFrame:
    """Extract each CSV member to ``<root>/<path>/<member>``; return its ``n_bytes`` and ``sha256``.

    Files are written when the result is evaluated. Archives that are unreadable or have no CSV
    members are reported as in :func:`read_zip_blocks`.
    """
    copy_member = partial(
        _copy_member, root=storage.qualify_path(archives.sparkSession, root)
    )
    return _map_files(
        _repartition_files(archives),
        partial(_read_archive, read_member=copy_member),
        _MEMBERS,
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a listing based on its total file size. Rows with ``content`` aren't shuffled."""
    if "content" in files.columns:
        return files
    (n_bytes,) = files.agg(F.sum("n_bytes")).first()
    return files.repartition(get_task_count(files.sparkSession, n_bytes or 0), "path")


def _read_and_repartition_blocks(files: DataFrame, read_file: FileReader) -> DataFrame:
    """Read files into blocks and repartition the blocks of large files across the cluster.

    A single task decompresses an archive, but parsing can be parallel. Small files skip this
    shuffle.
    """
    spark = files.sparkSession
    is_listing = "content" not in files.columns
    n_bytes = col("n_bytes") if is_listing else length("content")
    is_large = n_bytes > LARGE_FILE_BYTES
    sizes = dict(files.groupBy(is_large).agg(F.sum(n_bytes)).collect())
    n_tasks = {
        large: get_task_count(spark, sizes.get(large, 0)) for large in (False, True)
    }

    def read_blocks(large: bool) -> DataFrame:
        selected = files.filter(is_large == large)
        partitioned = (
            selected.repartition(n_tasks[large], "path") if is_listing else selected
        )
        return _map_files(partitioned, read_file, _BLOCKS)

    if True not in sizes:
        return read_blocks(large=False)
    shuffled = read_blocks(large=True).repartition(
        n_tasks[True], "path", "member", "records_before"
    )
    return read_blocks(large=False).unionByName(shuffled)


def _map_files(files: DataFrame, read_file: FileReader, schema: pa.Schema) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in read_file(file):
                rows.append(row)
                if (
                    len(rows) == _ROWS_PER_BATCH
                    or len(row.get("body", b"")) > 2 * BLOCK_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    source_column = "content" if "content" in files.columns else "uri"
    return files.select("path", source_column).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _read_csv_file(file: Mapping) -> Iterator[dict]:
    with open_file(file) as stream:
        encoding = _detect_encoding(stream)
        stream.seek(0)
        yield from _split_into_blocks(
            stream, {"path": file["path"], "encoding": encoding}
        )


def _read_first_record(file: Mapping) -> Iterator[dict]:
    with open_file(file) as stream:
        yield from _read_header(stream, {"path": file["path"], "encoding": UTF_8})


def _read_archive(file: Mapping, read_member: MemberReader) -> Iterator[dict]:
    """Read top-level CSV members, validating the whole archive first to avoid partial output."""
    with open_file(file) as stream:
        try:
            entries = _get_entry_openers(ZipFile(stream))
            encodings = {
                name: _detect_encoding(open_entry()) for name, open_entry in entries
            }
        except _DAMAGE as error:
            yield {"path": file["path"], "error": f"{type(error).__name__}: {error}"}
            return
        members = {
            n: opener
            for n, opener in entries
            if "/" not in n and n.lower().endswith(".csv")
        }
        if not members:
            yield {"path": file["path"]}
        for name, open_entry in members.items():
            origin = {"path": file["path"], "member": name, "encoding": encodings[name]}
            yield from read_member(open_entry(), origin)


def _get_entry_openers(archive: ZipFile) -> list[tuple[str, Callable[[], BinaryIO]]]:
    """Return a ``(name, opener)`` pair for each archive entry.

    Small archives are decompressed into memory once; large ones are streamed on every open.
    """
    entries = archive.infolist()
    if sum(entry.file_size for entry in entries) > 8 * LARGE_FILE_BYTES:
        return [(entry.filename, partial(archive.open, entry)) for entry in entries]
    decompressed = (
        (entry.filename, b"".join(_iter_chunks(archive.open(entry))))
        for entry in entries
    )
    return [(name, partial(io.BytesIO, content)) for name, content in decompressed]


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, BLOCK_BYTES), b"")


def _detect_encoding(stream: BinaryIO) -> str:
    """Detect the stream's encoding, always reading to EOF to trigger ZIP checksum validation."""
    try:
        deque(codecs.iterdecode(_iter_chunks(stream), "utf-8"), maxlen=0)
    except UnicodeDecodeError:
        deque(_iter_chunks(stream), maxlen=0)
        return LATIN_1
    return UTF_8


def _read_header(stream: BinaryIO, origin: Mapping) -> Iterator[dict]:
    yield {**origin, "header": _split_header(stream, origin["encoding"])[0]}


def _split_header(stream: BinaryIO, encoding: str) -> tuple[bytes | None, bytes]:
    """Return the first record (``None`` if missing or too long) and the bytes buffered after it."""
    buffer = stream.read(BLOCK_BYTES)
    if encoding == UTF_8:
        buffer = buffer.removeprefix(codecs.BOM_UTF8)
    while len(buffer) <= LONGEST_RECORD_BYTES + BLOCK_BYTES:
        match = _FIRST_RECORD.search(buffer)
        is_complete = match and match.end() < len(buffer)
        next_chunk = b"" if is_complete else stream.read(max(BLOCK_BYTES, len(buffer)))
        if not next_chunk:
            return (match[0], buffer[match.end() :]) if match else (None, b"")
        buffer = (buffer if match else b"") + next_chunk
    return None, b""


def _split_into_blocks(stream: BinaryIO, origin: Mapping) -> Iterator[dict]:
    header, buffer = _split_header(stream, origin["encoding"])
    block = {**origin, "header": header, "records_before": 0}
    n_trailing_bytes = 0
    # Keep the trailing record buffered, since it may continue in the next chunk.
    while header and (
        next_chunk := stream.read(max(BLOCK_BYTES, n_trailing_bytes // 4))
    ):
        boundary, n_records = _find_last_record_boundary(buffer)
        n_trailing_bytes = len(buffer) - boundary
        yield {**block, "body": buffer[:boundary]}
        block["records_before"] += n_records
        if n_trailing_bytes > LONGEST_RECORD_BYTES:
            record_no = block["records_before"] + 1
            error = f"Not read from record {record_no} on, which exceeds {LONGEST_RECORD_BYTES} bytes"
            yield {**block, "body": b"", "error": error}
            return
        buffer = buffer[boundary:] + next_chunk
    yield {**block, "body": buffer}


def _find_last_record_boundary(text: bytes) -> tuple[int, int]:
    """Return the offset after the last unquoted newline and the number of records before it."""
    parts = _QUOTED_FIELD.split(text)
    offset = len(text)
    for index, part in enumerate(reversed(parts)):
        offset -= len(part)
        if index % 2 == 0 and b"\n" in part:
            *lines, _ = b'"'.join(parts[::2]).split(b"\n")
            return offset + part.rindex(b"\n") + 1, len(lines) - lines.count(
                b""
            ) - lines.count(b"\r")
    return 0, 0


def _copy_member(stream: BinaryIO, origin: Mapping, root: str) -> Iterator[dict]:
    digest, n_bytes = hashlib.sha256(), 0
    with create_file(root, f"{origin['path']}/{origin['member']}") as target:
        for chunk in _iter_chunks(stream):
            target.write(chunk)
            digest.update(chunk)
            n_bytes += len(chunk)
    yield {**origin, "n_bytes": n_bytes, "sha256": digest.hexdigest()}
