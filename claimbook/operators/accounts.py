"""Company and market metrics from the effective filings. All operators take a cleaned ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last_day,
    max_by,
    row_number,
    when,
)

from claimbook.functions.money import safe_divide, sum_or_zero
from claimbook.functions.periods import quarter_index
from claimbook.operators.filings import (
    COMPANY_QUARTER,
    FILING,
    compute_account_totals,
    compute_filing_totals,
)
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import drop_missing_keys
from claimbook.operators.ordering import get_last_per_key
from claimbook.operators.reports import cast_to_double
from claimbook.storage import materialize

# Account code prefix of each group in the chart of accounts.
ACCOUNT_GROUPS = {"revenue": "31", "claim_cost": "41", "admin_cost": "46"}


def loss_ratios(ledger: DataFrame) -> DataFrame:
    """Compute cost-to-revenue ratios from each company's latest filing per calendar quarter.

    Subtotal accounts are excluded. ``loss_ratio`` covers claim costs and ``combined_ratio`` adds
    administrative costs; both are null unless revenue is positive. ``market_ratio`` is the
    aggregate loss ratio of all companies with positive revenue in the quarter.
    """
    accounts = compute_account_totals(
        _filter_valid_quarters(ledger), col("valor_despesa")
    )
    group_sums = (
        sum_or_zero(when(col("is_leaf") & col("code").startswith(prefix), col("total")))
        for prefix in ACCOUNT_GROUPS.values()
    )
    filings = accounts.groupBy(*FILING).agg(*group_sums).toDF(*FILING, *ACCOUNT_GROUPS)
    latest = materialize(
        get_last_per_key(filings, COMPANY_QUARTER, "landed_at"), "latest-filings"
    )
    revenue, claim_cost, admin_cost = map(col, ACCOUNT_GROUPS)
    by_quarter = latest.filter(revenue > 0).groupBy("trimestre")
    market = by_quarter.agg(
        safe_divide(F.sum(claim_cost), F.sum(revenue)).alias("market_ratio")
    )
    ratios = lookup(latest, market, ["trimestre"], "left").select(
        *COMPANY_QUARTER,
        *ACCOUNT_GROUPS,
        when(revenue > 0, safe_divide(claim_cost, revenue)).alias("loss_ratio"),
        when(revenue > 0, safe_divide(claim_cost + admin_cost, revenue)).alias(
            "combined_ratio"
        ),
        "market_ratio",
    )
    return cast_to_double(ratios, *ACCOUNT_GROUPS)


def quarter_vintages(ledger: DataFrame) -> DataFrame:
    """Compute each calendar quarter's claim total as of the end of each month with a filing for it.

    Each filing contributes its delta from the one it supersedes, so a running sum over the months
    gives the total of the effective filings. ``revision`` is the change since the previous
    snapshot, and ``share_of_final`` is the ratio to the final snapshot.
    """
    total = col("total")
    n_filings = col("n_filings")
    monthly = (
        compute_filing_totals(_filter_valid_quarters(ledger))
        .groupBy(*COMPANY_QUARTER, last_day("landed_at").alias("as_of"))
        .agg(max_by(total, "landed_at").alias("total"), count("*").alias("n_filings"))
    )
    company_window = Window.partitionBy(*COMPANY_QUARTER).orderBy("as_of")
    running_count = F.sum(n_filings).over(company_window)
    changes = monthly.select(
        "trimestre",
        "as_of",
        (running_count == n_filings).alias("enters"),
        ((running_count > 1) & (running_count - n_filings <= 1)).alias("refiles"),
        (total - lag(total, default=0).over(company_window)).alias("change"),
    )
    quarter_window = Window.partitionBy("trimestre")
    running_window = quarter_window.orderBy("as_of")
    change = F.sum("change")
    return changes.groupBy("trimestre", "as_of").agg(
        F.sum(count_if("enters")).over(running_window).alias("n_companies"),
        F.sum(count_if("refiles")).over(running_window).alias("n_refiled"),
        F.sum(change).over(running_window).cast("double").alias("total"),
        when(row_number().over(running_window) > 1, change)
        .cast("double")
        .alias("revision"),
        safe_divide(
            F.sum(change).over(running_window), F.sum(change).over(quarter_window)
        ).alias("share_of_final"),
    )


def _filter_valid_quarters(ledger: DataFrame) -> DataFrame:
    return drop_missing_keys(ledger).filter(quarter_index(col("trimestre")).isNotNull())
