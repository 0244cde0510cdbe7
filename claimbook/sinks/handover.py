"""Staging CSVs passed between pipeline stages: UTF-8, semicolon-delimited, uppercase header."""

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimbook import storage
from claimbook.functions.text import null_if_marker
from claimbook.sources.unpacking import read_first_records

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": True,
    "encoding": "UTF-8",
}
_GLOB_CHARACTER = re.compile(r"[\\\[\]{}*?]")

# Fields may contain line breaks, so files are not splittable on read. This limit keeps them small.
RECORDS_PER_FILE = 1_000_000

# Sort keys that order staged rows by file, then by position within the file.
FILE_ORDER = ("file", "line_no")


class MissingColumn(ValueError):
    """Raised when a staging CSV is missing a required column."""


def csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Overwrite or append to the CSV directory at ``path``. An empty ``df`` writes only a header.

    Strings are written unchanged. Pass measures as decimals to avoid scientific notation.
    """
    storage.check_replaceable(df.sparkSession, path)
    df.toDF(*(name.upper() for name in df.columns)).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode=mode)


def read_staged_csv(
    spark: SparkSession, path: str, schema: str, in_order: bool = False
) -> DataFrame:
    """Read a staging CSV file or directory into ``schema``, converting null markers to null.

    Columns are resolved from each file's header, so column order and extra columns are ignored.
    A missing column or non-numeric measure fails the job instead of silently dropping amounts.
    With ``in_order``, the result also includes the :data:`FILE_ORDER` columns.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"Hand-over not found: {path}. Run the stage that writes it first."
        )
    target_schema = StructType.fromDDL(schema)
    required_columns = tuple(name.upper() for name in target_schema.names)
    files_by_header = _group_files_by_header(spark, path) or {required_columns: []}
    # Sort by file name length first so that part-100000 follows part-99999.
    file_name = col("_metadata.file_name")
    sort_keys = struct(length(file_name), file_name), monotonically_increasing_id()
    order_columns = list(map(Column.alias, sort_keys, FILE_ORDER)) if in_order else []

    def read_file_group(header: tuple[str, ...], files: list[str]) -> DataFrame:
        if missing := [name for name in required_columns if name not in header]:
            raise MissingColumn(f"The header of {files[0]} lacks {', '.join(missing)}")
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", uri) for uri in files]
        paths = escaped_paths if len(files_by_header) > 1 else path
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        raw_df = reader.csv(
            paths, schema=", ".join(f"c{n} string" for n in range(len(header)))
        )
        columns = (
            _cast_to_field_type(raw_df[header.index(field.name.upper())], field)
            for field in target_schema
        )
        return raw_df.select(*columns, *order_columns)

    return reduce(
        DataFrame.union, (read_file_group(*group) for group in files_by_header.items())
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group Spark's input files at ``path`` by header, skipping empty files."""
    uris = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    files_by_header = defaultdict(list)
    for uri, header in sorted(read_first_records(spark, uris).items()):
        if header:
            (names,) = csv.reader(
                [header.decode(errors="replace")], delimiter=_CSV_OPTIONS["sep"]
            )
            files_by_header[tuple(name.strip().upper() for name in names)].append(uri)
    return files_by_header


def _cast_to_field_type(raw_value: Column, field: StructField) -> Column:
    text = null_if_marker(raw_value)
    value = text.try_cast(field.dataType)
    # The year comes from a directory name that may not contain one, so it may cast to null.
    if not isinstance(field.dataType, StringType) and field.name != "ano":
        error_message = concat(
            lit(f"Unreadable {field.name.upper()} in the hand-over: "), text
        )
        value = coalesce(value, when(text.isNotNull(), raise_error(error_message)))
    return value.alias(field.name)
