"""Filing operators for a cleaned ledger. A filing is one delivery of a company's quarterly rows."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    least,
    left,
    length,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from claimbook.functions.money import sum_or_zero
from claimbook.functions.periods import quarter_index, quarter_label, quarter_of_year
from claimbook.functions.text import strip
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import drop_missing_keys, normalize_amounts
from claimbook.operators.ordering import get_top_n_per_group
from claimbook.operators.reports import cast_to_double
from claimbook.schemas import NOT_AVAILABLE
from claimbook.session import get_task_count
from claimbook.storage import checkpoint

COMPANY_QUARTER = ("reg_ans", "trimestre")
FILING = (*COMPANY_QUARTER, "landed_at")

# Spark sizes tasks by compressed bytes, which gives each one millions of these narrow rows.
_ROWS_PER_TASK = 250_000


def filter_filing_rows(ledger: DataFrame) -> DataFrame:
    """Keep the rows that belong to a filing: those with a key and a quarter label."""
    return drop_missing_keys(ledger).filter(col("trimestre") != NOT_AVAILABLE)


def compute_filing_totals(ledger: DataFrame) -> DataFrame:
    """Sum each filing's claims; a filing without claims has a total of 0."""
    claim_amount = when(col("is_claim"), col("valor_despesa"))
    return (
        filter_filing_rows(ledger)
        .groupBy(*FILING)
        .agg(sum_or_zero(claim_amount).alias("total"))
    )


def apply_refilings(ledger: DataFrame) -> DataFrame:
    """Keep the claims from each company's latest filing per quarter, with ``n_filings``.

    A filing supersedes earlier ones even if it has no claims itself.
    """
    rows = filter_filing_rows(ledger)
    latest_filings = rows.groupBy(*COMPANY_QUARTER).agg(
        F.max("landed_at").alias("landed_at"),
        count_distinct("landed_at").alias("n_filings"),
    )
    latest_claims = lookup(rows.filter("is_claim"), latest_filings, FILING)
    return latest_claims.select(
        "row_id", *COMPANY_QUARTER, "valor_despesa", "descricao", "n_filings"
    )


def find_refiled_quarters(totals: DataFrame) -> DataFrame:
    """Compare the two latest totals from :func:`compute_filing_totals` for each refiled quarter."""
    counts = totals.groupBy(*COMPANY_QUARTER).agg(count("*").alias("n_filings"))
    latest, previous = (
        F.max(when(col("place") == rank, col("total"))) for rank in (1, 2)
    )
    comparison = (
        get_top_n_per_group(totals, COMPANY_QUARTER, [desc("landed_at")], 2)
        .groupBy(*COMPANY_QUARTER)
        .agg(
            latest.alias("latest_total"),
            previous.alias("previous_total"),
            (latest - previous).alias("difference"),
        )
    )
    refiled = counts.filter(col("n_filings") > 1).join(
        comparison, list(COMPANY_QUARTER)
    )
    return cast_to_double(refiled, "latest_total", "previous_total", "difference")


def filing_gaps(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """List the registered companies missing a calendar quarter that other companies have filed."""
    quarter = quarter_index(col("trimestre"))
    company_quarters = ledger.select(*COMPANY_QUARTER).distinct()
    filed = checkpoint(
        company_quarters.groupBy("reg_ans").agg(collect_list(quarter).alias("filed"))
    )
    expected = filed.select(explode("filed").alias("quarter")).agg(
        collect_set("quarter")
    )
    missing = col("missing")
    return (
        drop_missing_keys(companies)
        .join(filed, "reg_ans", "left")
        .withColumn("filed", coalesce("filed", array()))
        .withColumn("missing", sort_array(array_except(expected.scalar(), "filed")))
        .filter(F.size(missing) > 0)
        .select(
            "reg_ans",
            "razao_social",
            F.size("filed").cast("bigint").alias("n_filed"),
            F.size(missing).cast("bigint").alias("n_missing"),
            array_join(transform(missing, quarter_label), ",").alias(
                "missing_quarters"
            ),
        )
    )


def compute_account_totals(ledger: DataFrame, amount: Column) -> DataFrame:
    """Compute ``total``, ``n_rows`` and ``is_leaf`` per filing and account ``code``.

    An account is a subtotal rather than a leaf if its code is a proper prefix of another code in
    the same filing. Codes with only null amounts count toward this check but are not returned.

    Filing sizes are computed first so that task count, not task size, scales with the ledger.
    A filing that fits in one task is processed there; larger ones are split across several.
    """
    code = coalesce(strip(col("cd_conta_contabil")), lit(""))
    rows = ledger.select(*FILING, code.alias("code"), amount.alias("amount"))
    filing_hash = xxhash64(*FILING)
    size = col("count")
    exceeds_task_size = size > _ROWS_PER_TASK
    filing_sizes = rows.groupBy(filing_hash.alias("filing")).count()
    # Safe to collect: there are fewer large filings than tasks.
    large_filing_hashes, n_large_rows, n_small_rows = filing_sizes.agg(
        collect_list(when(exceeds_task_size, col("filing"))),
        sum_or_zero(when(exceeds_task_size, size)),
        sum_or_zero(when(~exceeds_task_size, size)),
    ).first()
    is_large = filing_hash.isin(large_filing_hashes)
    small_filing_totals = _flag_leaves_by_sort(rows.filter(~is_large), n_small_rows)
    large_filing_totals = _flag_leaves_by_prefix(rows.filter(is_large), n_large_rows)
    return small_filing_totals.unionByName(large_filing_totals).filter(
        col("n_rows") > 0
    )


def _flag_leaves_by_sort(rows: DataFrame, n_rows: int) -> DataFrame:
    """Flag leaves by sorting each filing's codes, so a subtotal directly precedes a descendant."""
    code = col("code")
    next_code = lead(code, default="").over(Window.partitionBy(*FILING).orderBy(code))
    accounts = _aggregate_accounts(_repartition_by_row_count(rows, n_rows, *FILING))
    return accounts.withColumn("is_leaf", (code == "") | ~next_code.startswith(code))


def _flag_leaves_by_prefix(rows: DataFrame, n_rows: int) -> DataFrame:
    """Flag leaves by exploding codes into prefixes, to avoid shuffling a filing to one task."""
    code = col("code")
    prefix_lengths = sequence(least(length(code), lit(1)), length(code))
    is_full_code = col("length") == length(code)
    return (
        _repartition_by_row_count(_aggregate_accounts(rows), n_rows, *FILING, "code")
        .withColumn("length", explode(prefix_lengths))
        .filter(~is_full_code | (col("n_rows") > 0))
        .groupBy(*FILING, left(code, col("length")).alias("prefix"))
        .agg(
            F.sum(when(is_full_code, col("total"))).alias("total"),
            F.sum(when(is_full_code, col("n_rows"))).alias("n_rows"),
            bool_and(is_full_code).alias("is_leaf"),
        )
        .withColumnRenamed("prefix", "code")
    )


def _aggregate_accounts(rows: DataFrame) -> DataFrame:
    accounts = rows.groupBy(*FILING, "code")
    return accounts.agg(F.sum("amount").alias("total"), count("amount").alias("n_rows"))


def _repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    return df.repartition(
        max(get_task_count(df.sparkSession), ceil(n_rows / _ROWS_PER_TASK)), *keys
    )


def leaf_account_totals(ledger: DataFrame) -> DataFrame:
    """Sum each company's claims per quarter, with and without subtotal accounts."""
    claim_amount = when(col("is_claim"), col("valor_despesa"))
    is_leaf = col("is_leaf")
    return (
        compute_account_totals(drop_missing_keys(ledger), claim_amount)
        .groupBy(*COMPANY_QUARTER)
        .agg(
            F.sum("total").cast("double").alias("total_all"),
            sum_or_zero(when(is_leaf, col("total")))
            .cast("double")
            .alias("total_leaves"),
            sum_or_zero(when(~is_leaf, col("n_rows"))).alias("n_subtotals"),
        )
    )


def quarter_movements(claims: DataFrame) -> DataFrame:
    """Convert year-to-date balances into a quarterly ``movement``.

    ``carry_gap`` is the opening balance minus the previous quarter's closing balance. It is 0 when
    the two reconcile, and null in a year's first quarter, when balances reset.
    """
    opening = col("opening")
    closing = col("closing")
    quarter = col("quarter")
    balances = (
        normalize_amounts(drop_missing_keys(claims), "vl_saldo_inicial", "opening")
        .groupBy(*COMPANY_QUARTER)
        .agg(F.sum(opening).alias("opening"), F.sum("valor_despesa").alias("closing"))
        .withColumn("quarter", quarter_index(col("trimestre")))
        .dropna(subset="quarter")
    )
    prev_quarter_window = (
        Window.partitionBy("reg_ans").orderBy(quarter).rangeBetween(-1, -1)
    )
    carry_gap = when(
        quarter_of_year(quarter) > 1, opening - F.max(closing).over(prev_quarter_window)
    )
    movements = balances.withColumns(
        {"movement": closing - opening, "carry_gap": carry_gap}
    )
    return cast_to_double(
        movements.drop("quarter"), "opening", "closing", "movement", "carry_gap"
    )
