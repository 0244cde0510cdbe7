"""Clean ledger rows: normalize keys, periods and amounts, and filter claims.

All operators are stateless and shuffle-free, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from claimbook.functions.identifiers import normalize_company_key
from claimbook.functions.money import to_money, normalize_decimal_separator
from claimbook.functions.periods import folder_quarter, folder_year
from claimbook.functions.text import (
    CLAIM_KEYWORDS,
    has_value,
    is_claim,
    null_if_marker,
    strip,
)
from claimbook.schemas import MONEY_TYPE

AMOUNT_OK = "ok"


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace null markers, such as ``N/A`` and empty strings, with null in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: null_if_marker(col(name)) for name in string_columns})


def tag_period(df: DataFrame, folder: str = "folder") -> DataFrame:
    """Add ``trimestre`` and ``ano`` from a folder name such as ``2025_1T2025``."""
    folder_name = col(folder)
    return df.withColumns(
        {"trimestre": folder_quarter(folder_name), "ano": folder_year(folder_name)}
    )


def normalize_keys(df: DataFrame, column: str = "reg_ans") -> DataFrame:
    """Normalize registry numbers to a canonical key format."""
    return df.withColumn(column, normalize_company_key(col(column)))


def normalize_amounts(
    df: DataFrame,
    source: str = "vl_saldo_final",
    target: str = "valor_despesa",
    status: str | None = None,
) -> DataFrame:
    """Parse a string column of amounts in plain or Brazilian notation into exact decimals.

    Missing or unparseable values become 0. The optional ``status`` column distinguishes them from
    true zeros: it is ``ok``, ``missing`` or ``unreadable``.
    """
    raw_amount = col(source)
    amount = col("_amount")
    output_columns = {target: coalesce(amount, lit(0).cast(MONEY_TYPE))}
    if status:
        error_status = when(has_value(raw_amount), "unreadable").otherwise("missing")
        output_columns[status] = when(amount.isNotNull(), AMOUNT_OK).otherwise(
            error_status
        )
    # Each step references its input several times, so use separate projections to evaluate it once.
    return (
        df.withColumn("_amount", strip(raw_amount))
        .withColumn("_amount", normalize_decimal_separator(amount))
        .withColumn("_amount", to_money(amount))
        .withColumns(output_columns)
        .drop("_amount")
    )


def filter_claims(
    ledger: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Keep the rows whose description contains a keyword (case-insensitive substring match)."""
    return ledger.filter(is_claim(col("descricao"), keywords))


def clean_fields(df: DataFrame) -> DataFrame:
    """Clean key and description, and add ``valor_despesa``, ``amount_status`` and ``is_claim``."""
    description = col("descricao")
    derived_columns = {
        "is_claim": is_claim(description),
        "descricao": when(has_value(description), strip(description)),
    }
    return normalize_amounts(normalize_keys(df), status="amount_status").withColumns(
        derived_columns
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Apply :func:`clean_fields` to a table of raw ledger rows, and add each row's period."""
    account_code = null_if_marker(col("cd_conta_contabil"))
    return clean_fields(tag_period(ledger)).withColumn(
        "cd_conta_contabil", account_code
    )


def extract_claims(
    ledger: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Filter a raw ledger to its claims and clean them. Duplicates and refilings are retained."""
    return clean_ledger(filter_claims(ledger, keywords)).drop("is_claim")


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Drop the rows whose key is null or empty."""
    return df.filter(col("reg_ans") != "")
