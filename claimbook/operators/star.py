"""Consolidated claims and their star schema: a company dimension and a fact table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from claimbook.functions.periods import quarter_index
from claimbook.operators.joins import LookupTable
from claimbook.operators.ledger import markers_to_null
from claimbook.operators.ordering import get_first_per_key, with_running_sums
from claimbook.schemas import (
    COMPANY_ATTRIBUTES,
    COMPANY_COLUMNS,
    CONSOLIDATED_COLUMNS,
    FACT_COLUMNS,
    NOT_AVAILABLE,
    NOT_DETERMINED,
)

# Placeholder attributes for claims whose key has no match in the registry.
UNKNOWN_COMPANY = {
    "cnpj": NOT_AVAILABLE,
    "razao_social": NOT_AVAILABLE,
    "uf": NOT_DETERMINED,
    "modalidade": NOT_DETERMINED,
}

# Row IDs are unique, so bucketing on all but the low 16 bits gives at most 65,536 rows per bucket.
_ROW_ID_BUCKET_BITS = 16


def build_company_lookup(companies: DataFrame, *extra_columns: str) -> LookupTable:
    """Build a reusable lookup table of company attributes and any ``extra_columns``."""
    matched = lit(True).alias("matched")
    attributes = companies.select(*COMPANY_COLUMNS, *extra_columns, matched)
    return LookupTable(attributes, ["reg_ans"], unique=True)


def enrich_ledger(claims: DataFrame, companies: LookupTable) -> DataFrame:
    """Add company attributes and a ``matched`` flag to each claim, preserving the row count.

    Only unmatched claims get placeholder values; a matched company's null attributes stay null.
    """
    is_matched = col("matched").isNotNull()
    attributes = {
        column: when(is_matched, col(column)).otherwise(placeholder)
        for column, placeholder in UNKNOWN_COMPANY.items()
    }
    return companies.attach_to(claims, "left").withColumns(
        {**attributes, "matched": is_matched}
    )


def select_consolidated_columns(
    enriched: DataFrame, *leading_columns: str
) -> DataFrame:
    """Select any ``leading_columns`` followed by the nine consolidated output columns."""
    return enriched.select(*leading_columns, *CONSOLIDATED_COLUMNS)


def build_expense_fact(claims: DataFrame) -> DataFrame:
    """Select the five fact columns, converting markers such as the empty key to null."""
    return markers_to_null(claims.select(*FACT_COLUMNS))


def union_periods(*deliveries: DataFrame) -> DataFrame:
    """Union the deliveries' fact columns, keeping duplicates, even of entire periods."""
    return reduce(
        DataFrame.unionByName, (df.select(*FACT_COLUMNS) for df in deliveries)
    )


def assign_fact_ids(claims: DataFrame) -> DataFrame:
    """Return the facts with a gapless ``id`` starting at 1, ordered by ``folder`` and ``row_id``.

    Only the row counts of small row ID buckets are sorted globally. The claims themselves are
    shuffled once, to be numbered within their bucket.
    """
    bucket_keys = ["folder", "stretch"]
    claims = claims.withColumn("stretch", shiftright("row_id", _ROW_ID_BUCKET_BITS))
    bucket_sizes = claims.groupBy(*bucket_keys).agg(count("*").alias("size"))
    offsets = with_running_sums(bucket_sizes, bucket_keys, n_claims=col("size")).select(
        *bucket_keys, (col("n_claims.so_far") - col("size")).alias("offset")
    )
    row_number = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("row_id"))
    fact_id = (col("offset") + row_number).alias("id")
    return markers_to_null(
        claims.join(offsets, bucket_keys).select(fact_id, *FACT_COLUMNS)
    )


def build_company_dimension(
    consolidated: DataFrame, order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the attributes of each key's first claim in ``order``. Null keys form a group."""
    company_rows = consolidated.select(*COMPANY_COLUMNS, *order)
    return get_first_per_key(company_rows, ["reg_ans"], order).drop(*order)


def fact_with_company(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join facts to companies, dropping facts with a null or unmatched key."""
    return build_company_lookup(companies).attach_to(facts).drop("matched")


def company_history(consolidated: DataFrame) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) of company attributes.

    Each ``version`` covers a company's successive filed quarters with identical attributes. A
    quarter's attributes come from the company's first row in it. ``valid_to`` is the next
    version's ``valid_from``. The windows process one row per company and calendar quarter.
    """
    company_rows = consolidated.select(*COMPANY_COLUMNS, "trimestre", "line_no")
    quarterly_snapshots = (
        get_first_per_key(company_rows, ["reg_ans", "trimestre"], ["line_no"])
        .withColumn("quarter", quarter_index(col("trimestre")))
        .dropna(subset=["reg_ans", "quarter"])
    )
    attributes = struct(*COMPANY_ATTRIBUTES)
    company_window = Window.partitionBy("reg_ans")
    ordered_window = company_window.orderBy("quarter")
    version_starts = quarterly_snapshots.withColumns(
        {
            "is_start": ~attributes.eqNullSafe(lag(attributes).over(ordered_window)),
            "position": F.row_number().over(ordered_window),
            "n_filed": count("*").over(company_window),
        }
    ).filter("is_start")
    next_start = coalesce(lead("position").over(ordered_window), col("n_filed") + 1)
    return version_starts.select(
        "reg_ans",
        F.row_number().over(ordered_window).alias("version"),
        *COMPANY_ATTRIBUTES,
        col("trimestre").alias("valid_from"),
        lead("trimestre").over(ordered_window).alias("valid_to"),
        (next_start - col("position")).alias("n_quarters"),
    )
