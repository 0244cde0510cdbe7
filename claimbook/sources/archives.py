"""Readers for the raw zone, which has one folder per delivery with a ZIP of ledger CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    col,
    concat,
    count,
    lit,
    min_by,
    size,
    struct,
    when,
)

from claimbook.functions.periods import top_level_folder, folder_quarter
from claimbook.operators.ledger import tag_period
from claimbook.sources.csv_files import (
    normalize_headers,
    read_records,
    filter_well_formed,
)
from claimbook.sources.files import filter_paths
from claimbook.sources.unpacking import read_zip_blocks, read_zip_headers

LEDGER_FIELDS = ("reg_ans", "descricao", "vl_saldo_final")

OK = "ok"
MISSING_COLUMN = "missing_column"
NO_CSV = "no_csv"
BAD_ARCHIVE = "bad_archive"
UNTERMINATED_RECORD = "endless_record"


def filter_archive_files(files: DataFrame) -> DataFrame:
    """Filter to paths of the form ``folder/name.zip`` (case-insensitive) and add ``folder``."""
    archives = files.filter(col("path").rlike(r"(?i)^[^/]+/[^/]*\.zip\z"))
    return archives.withColumn("folder", top_level_folder(col("path")))


def get_first_archive_per_folder(files: DataFrame) -> DataFrame:
    """Return the first archive in each folder, ordered lexicographically by path only."""
    archives = filter_archive_files(files)
    if "content" not in archives.columns:
        first_archive = min_by(struct(*archives.columns), "path").alias("first")
        return archives.groupBy("folder").agg(first_archive).select("first.*")
    first_paths = archives.groupBy("folder").agg(F.min("path").alias("path"))
    excluded_paths = archives.select("path").join(first_paths, "path", "left_anti")
    return filter_paths(archives, excluded_paths, keep=False)


def read_ledger_records(archives: DataFrame) -> DataFrame:
    """Parse the archives' CSV members into raw ledger records, using each member's own header.

    In addition to the columns of :func:`~claimbook.sources.csv_files.read_records`, rows have
    ``path``, ``member``, ``folder``, its period, and the file's ``status`` and ``error``. An
    unusable file produces a row with a failure status and does not affect other files.
    """
    status = (
        when(col("member").isNull() & col("error").isNotNull(), BAD_ARCHIVE)
        .when(col("member").isNull(), NO_CSV)
        .when(size(_find_missing_headers()) > 0, MISSING_COLUMN)
        .when(col("error").isNotNull(), UNTERMINATED_RECORD)
        .otherwise(OK)
    )
    header_error = concat(
        lit("The header lacks "), array_join(_find_missing_headers(), ", ")
    )
    error = when(col("status") == MISSING_COLUMN, header_error).otherwise(col("error"))
    blocks = (
        normalize_headers(read_zip_blocks(archives))
        .withColumns({"folder": top_level_folder(col("path")), "status": status})
        .withColumn("error", error)
    )
    headers = {field: lit(field.upper()) for field in LEDGER_FIELDS}
    return read_records(tag_period(blocks), headers, usable=col("status") == OK)


def ledger_scan(archives: DataFrame) -> DataFrame:
    """Return all well-formed raw ledger records with their source location and period."""
    lineage_columns = ("path", "member", "record_no", "trimestre", "ano")
    return filter_well_formed(read_ledger_records(archives)).select(
        *lineage_columns, *LEDGER_FIELDS
    )


def header_layouts(archives: DataFrame) -> DataFrame:
    """Count archive members by quarter, column layout and encoding, parsing only the headers."""
    headers = normalize_headers(read_zip_headers(archives)).filter(
        col("member").isNotNull()
    )
    members = headers.select(
        "path",
        folder_quarter(top_level_folder(col("path"))).alias("trimestre"),
        array_join("names", ";").alias("layout"),
        "encoding",
        (size(_find_missing_headers()) == 0).alias("usable"),
    )
    return members.groupBy("trimestre", "layout", "encoding").agg(
        count("*").alias("n_files"),
        F.min("path").alias("first_path"),
        bool_and("usable").alias("usable"),
    )


def _find_missing_headers() -> Column:
    return array_except(lit([field.upper() for field in LEDGER_FIELDS]), "names")
