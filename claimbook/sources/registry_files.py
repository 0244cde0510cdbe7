"""Readers for the published company registry CSV files, whose column names and order vary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, when

from claimbook.schemas import COMPANY_COLUMNS, NOT_DETERMINED
from claimbook.sources.csv_files import (
    normalize_headers,
    read_records,
    filter_well_formed,
)
from claimbook.sources.unpacking import read_csv_blocks

# One header name predicate per company column, in the same order as COMPANY_COLUMNS.
HEADER_RULES = {
    "key_column": lambda name: name.contains("REGISTRO") & ~name.contains("DATA"),
    "tax_column": lambda name: name.contains("CNPJ"),
    "name_column": lambda name: name.contains("RAZAO") | name.contains("NOME"),
    "state_column": lambda name: (name == "UF") | name.contains("ESTADO"),
    "type_column": lambda name: name.contains("MODALIDADE"),
}
_HEADER_FIELD_BY_COLUMN = dict(zip(COMPANY_COLUMNS, HEADER_RULES, strict=True))


def read_registry_blocks(files: DataFrame) -> DataFrame:
    """Split the files into blocks and add the first matching header for each company column.

    A file is ``usable`` if it has key, tax ID and name columns.
    """
    matched_headers = {
        field: get(F.filter("names", rule), 0) for field, rule in HEADER_RULES.items()
    }
    usable = (
        isnotnull("key_column") & isnotnull("tax_column") & isnotnull("name_column")
    )
    return (
        normalize_headers(read_csv_blocks(files))
        .withColumns(matched_headers)
        .withColumn("usable", usable)
    )


def resolve_columns(blocks: DataFrame) -> DataFrame:
    """Return each file's mapping of company columns to headers and whether the file is usable."""
    return blocks.select("path", *HEADER_RULES, "usable").distinct()


def read_registry_records(blocks: DataFrame) -> DataFrame:
    """Return usable files' records as strings, defaulting absent state/type columns to ``ND``."""
    headers = {column: col(field) for column, field in _HEADER_FIELD_BY_COLUMN.items()}
    optional_columns = {
        column: when(headers[column].isNull(), NOT_DETERMINED).otherwise(col(column))
        for column in ("uf", "modalidade")
    }
    records = filter_well_formed(read_records(blocks, headers, usable=col("usable")))
    return records.withColumns(optional_columns).select(
        "path", "record_no", *COMPANY_COLUMNS
    )
