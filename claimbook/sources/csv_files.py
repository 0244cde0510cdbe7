"""Decode CSV files and byte blocks, and parse them into records and named fields."""

import codecs
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    size,
    startswith,
    struct,
    substr,
    when,
)

from claimbook.functions.csv_text import (
    header_names,
    split_fields,
    split_records,
    unquote,
)
from claimbook.functions.text import UTF_8, decode, detect_encoding, null_if_marker


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file's ``content`` as UTF-8, or entirely as Latin-1 if any of it is invalid."""
    content = col("content")
    encoding = col("encoding")
    has_bom = (encoding == UTF_8) & startswith(content, lit(codecs.BOM_UTF8))
    without_bom = when(has_bom, substr(content, lit(4))).otherwise(content)
    return (
        files.withColumn("encoding", detect_encoding(content))
        .select("path", "encoding", decode(without_bom, encoding).alias("decoded"))
        .withColumn("n_chars", length("decoded").cast("bigint"))
    )


def normalize_headers(blocks: DataFrame) -> DataFrame:
    """Replace the raw ``header`` of each block with ``names``, stripped and upper-cased."""
    names = header_names(decode(col("header"), col("encoding")))
    return blocks.withColumn("names", names).drop("header")


def read_records(
    blocks: DataFrame, headers: Mapping[str, Column], usable: Column
) -> DataFrame:
    """Explode the usable blocks into one row per record, selecting fields by header name.

    ``headers`` maps each output column to its source header name. Null markers and missing fields
    become null. Every row also has ``record_no``, the raw ``record``, ``is_overlong`` and
    ``ends_block``. A block that yields no records produces one row with a null ``record_no``, so
    that every file can be accounted for.
    """
    positions = struct(
        *(
            (array_position("names", name) - 1).cast("int").alias(c)
            for c, name in headers.items()
        )
    )
    records = when(usable, split_records(decode(col("body"), col("encoding"))))
    passthrough_columns = [
        c
        for c in blocks.columns
        if c not in ("names", "encoding", "records_before", "body")
    ]
    per_block = blocks.withColumns(
        {"positions": positions, "width": size("names"), "records": records}
    ).withColumn("n_records", size("records"))
    per_record = per_block.select(
        "*", posexplode_outer("records").alias("index", "record")
    )
    with_fields = _add_columns_with_pushdown_barrier(
        per_record, fields=split_fields(col("record"))
    )
    parsed = _add_columns_with_pushdown_barrier(
        with_fields, **{c: unquote(get("fields", col("positions")[c])) for c in headers}
    )
    return parsed.select(
        *passthrough_columns,
        (col("records_before") + col("index") + 1).alias("record_no"),
        "record",
        coalesce(size("fields") > col("width"), lit(False)).alias("is_overlong"),
        coalesce(col("index") + 1 == col("n_records"), lit(True)).alias("ends_block"),
        *(null_if_marker(col(c)).alias(c) for c in headers),
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Drop :func:`read_records` rows that are placeholders or have more fields than the header."""
    return records.filter(col("record_no").isNotNull() & ~col("is_overlong"))


def _add_columns_with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that predicate pushdown doesn't re-evaluate them."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
