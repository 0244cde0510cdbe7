"""Data quality reports on unmatched, invalid, duplicate and dropped records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from claimbook.functions.text import is_claim, wording
from claimbook.operators.ledger import AMOUNT_OK
from claimbook.operators.registry import validate_tax_ids
from claimbook.storage import materialize, use_sort_aggregation

# Two claims are duplicates if they match on all of these columns.
CLAIM_DEDUPE_KEYS = (
    "reg_ans",
    "trimestre",
    "cd_conta_contabil",
    "descricao",
    "valor_despesa",
)


def validation_report(consolidated: DataFrame) -> DataFrame:
    """Count rows and companies per tax ID status, validating each company's tax ID only once."""
    tax_id_counts = consolidated.groupBy("reg_ans", "cnpj").agg(
        count("*").alias("n_rows")
    )
    return count_by_tax_id_status(tax_id_counts)


def count_by_tax_id_status(
    tax_id_counts: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``n_rows``, the company count and ``extra_aggs`` by ``keys`` and tax ID status."""
    n_companies = count_distinct("reg_ans").alias("n_companies")
    by_status = validate_tax_ids(tax_id_counts).groupBy(*keys, "cnpj_status")
    return by_status.agg(F.sum("n_rows").alias("n_rows"), n_companies, *extra_aggs)


def build_coverage_aggregates() -> tuple[Column, Column]:
    """Return the aggregates ``unmatched`` and ``total`` for a table of enriched claims."""
    return count_if(~col("matched")).alias("unmatched"), count("*").alias("total")


def match_coverage(claims: DataFrame, companies: DataFrame) -> DataFrame:
    """Count claims with no matching company and total claims. Always returns one row."""
    key_counts = claims.groupBy("reg_ans").agg(count("*").alias("n_rows"))
    n_unmatched = when(col("matched").isNull(), col("n_rows"))
    return key_counts.join(
        companies.withColumn("matched", lit(True)), "reg_ans", "left"
    ).agg(
        coalesce(F.sum(n_unmatched), lit(0)).alias("unmatched"),
        coalesce(F.sum("n_rows"), lit(0)).alias("total"),
    )


def unmatched_companies(claims: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the keys in ``claims`` with no matching company, with their expense totals."""
    key_stats = claims.groupBy("reg_ans").agg(
        count("*").alias("n_rows"),
        F.sum("valor_despesa").cast("double").alias("total"),
        count_distinct("trimestre").alias("n_quarters"),
        F.min("row_id").alias("first_row_id"),
    )
    return key_stats.join(companies, "reg_ans", "left_anti")


def reconcile_summary(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Group cleaned ledger rows by the first rule, if any, that excludes them from the summary.

    ``n_zeroed`` counts the missing or unparseable amounts that defaulted to 0.
    """
    counts = ledger.groupBy("reg_ans", "trimestre", "is_claim").agg(
        count("*").alias("n_rows"),
        F.sum("valor_despesa").alias("total"),
        count_if(col("amount_status") != AMOUNT_OK).alias("n_zeroed"),
    )
    company_status = (
        when(col("razao_social").isNull(), "no_name")
        .when(col("uf").isNull(), "no_state")
        .otherwise("summarized")
    )
    row_status = when(col("is_claim"), coalesce("fate", lit("unmatched"))).otherwise(
        "not_claim"
    )
    return (
        counts.join(
            companies.select("reg_ans", company_status.alias("fate")), "reg_ans", "left"
        )
        .groupBy("trimestre", row_status.alias("fate"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").cast("double").alias("total"),
            F.sum("n_zeroed").alias("n_zeroed"),
        )
    )


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return one row per group of duplicate claims, with the ``excess`` they add to the totals.

    A null ``landed_at`` counts as one delivery. The result is computed eagerly, with a single
    shuffle of the claims, and materialized in a work table.
    """
    # A distinct count would shuffle every claim a second time.
    n_deliveries = size(collect_set("landed_at")) + F.max(isnull("landed_at")).cast(
        "bigint"
    )
    # Rows enter the shuffle sorted by these keys, and adjacent identical strings compress well.
    keys = dict.fromkeys(
        ("descricao", "cd_conta_contabil", "trimestre", *CLAIM_DEDUPE_KEYS)
    )
    claim_counts = claims.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n_rows"),
        n_deliveries.alias("n_deliveries"),
    )
    excess = (col("valor_despesa") * (col("n_rows") - 1)).cast("double")
    duplicates = claim_counts.filter(col("n_rows") > 1).select(
        "first_row_id",
        "reg_ans",
        "trimestre",
        "n_rows",
        "n_deliveries",
        excess.alias("excess"),
    )
    with use_sort_aggregation(claims.sparkSession):
        return materialize(duplicates, "duplicate-claims")


def expenses_by_description(ledger: DataFrame) -> DataFrame:
    """Aggregate a cleaned ledger by normalized description to show claim keyword coverage."""
    company_totals = ledger.groupBy("descricao", "reg_ans").agg(
        count("*").alias("n_rows"), F.sum("valor_despesa").alias("total")
    )
    return (
        company_totals.withColumn("wording", wording(col("descricao")))
        .groupBy("wording")
        .agg(
            is_claim(col("wording")).alias("is_claim"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct(nullif("reg_ans", lit(""))).alias("n_companies"),
            F.sum("total").cast("double").alias("total"),
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows`` for each of the named tables."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
