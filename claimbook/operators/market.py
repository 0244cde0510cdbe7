"""Market analysis by state, company type and quarter.

All functions take consolidated claims whose missing-value markers have been converted to null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    when,
)

from claimbook.functions.money import exceeds_mean, safe_divide
from claimbook.operators.joins import lookup
from claimbook.operators.ordering import get_top_n_per_group, with_running_sums
from claimbook.schemas import NOT_DETERMINED
from claimbook.storage import checkpoint


def expense_cube(consolidated: DataFrame) -> DataFrame:
    """Aggregate claims over every combination of state, company type and quarter.

    ``rolled_up`` is the grouping ID bitmask (state 4, company type 2, quarter 1), which
    distinguishes subtotal rows from rows with a null dimension value. Claims are pre-aggregated
    per company before the cube expands them.
    """
    dimensions = ("uf", "modalidade", "trimestre")
    company_totals = consolidated.groupBy(*dimensions, "reg_ans").agg(
        count("*").alias("n_rows"), F.sum("valor_despesa").alias("total")
    )
    cube = company_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_rows").alias("n_rows"),
        count_distinct("reg_ans").alias("n_companies"),
        F.sum("total").cast("double").alias("total"),
    )
    mean = safe_divide(col("total"), col("n_companies")).alias("media_por_operadora")
    return cube.select("rolled_up", *dimensions, "n_rows", "n_companies", "total", mean)


def state_leaders(consolidated: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` companies by expenses per state and year, with their market share."""
    market_keys, total = ["uf", "ano"], col("total")
    totals = checkpoint(_compute_company_totals(consolidated, *market_keys))
    market_totals = totals.groupBy(*market_keys).agg(F.sum(total).alias("market_total"))
    top_spenders = get_top_n_per_group(
        totals, market_keys, [total.desc(), "reg_ans"], n
    ).join(market_totals, market_keys)
    share = safe_divide(total, col("market_total")).alias("share")
    return top_spenders.select(
        *market_keys, "place", "reg_ans", total.cast("double"), share
    )


def market_concentration(consolidated: DataFrame) -> DataFrame:
    """Compute market concentration metrics per state and quarter.

    Returns the top-five share, the Herfindahl index and the minimum number of companies that
    account for half of the expenses. Only companies with a positive total are included.
    """
    market_keys = ["uf", "trimestre"]
    total = col("total")
    totals = _compute_company_totals(consolidated, *market_keys).filter(total > 0)
    order = [total.desc(), "reg_ans"]
    ranked = with_running_sums(
        totals, order, market_keys, companies=lit(1), spent=total
    )
    is_needed_for_half = (col("spent.so_far") - total) * 2 < col("spent.overall")
    top_five_total = F.sum(when(col("companies.so_far") <= 5, total))
    return ranked.groupBy(*market_keys).agg(
        count("*").alias("n_companies"),
        F.sum(total).cast("double").alias("total"),
        safe_divide(top_five_total, F.sum(total)).alias("top5_share"),
        F.sum(F.pow(safe_divide(total, col("spent.overall")), 2)).alias("hhi"),
        count_if(is_needed_for_half).alias("n_for_half"),
    )


def peer_comparison(consolidated: DataFrame) -> DataFrame:
    """Compare each company's quarterly total with those of companies of the same type.

    Ranks and medians are exact, derived from the cumulative count over distinct totals.
    """
    peer_keys = ["modalidade", "trimestre"]
    total = col("total")
    totals = checkpoint(_compute_company_totals(consolidated, *peer_keys))
    n_tied = col("n_tied")
    n_below = col("n_below")
    n_peers = col("n_peers")
    tie_counts = totals.groupBy(*peer_keys, total).agg(count("*").alias("n_tied"))
    distribution = with_running_sums(
        tie_counts, [total], peer_keys, counted=n_tied
    ).withColumns(
        {"n_below": col("counted.so_far") - n_tied, "n_peers": col("counted.overall")}
    )
    median_candidate = when(
        (n_below * 2 <= n_peers) & ((n_below + n_tied) * 2 >= n_peers), total
    )
    peer_stats = distribution.groupBy(*peer_keys).agg(
        F.sum(n_tied).alias("n_peers"),
        F.sum(total * n_tied).alias("peer_total"),
        safe_divide(F.min(median_candidate) + F.max(median_candidate), lit(2)).alias(
            "peer_median"
        ),
    )
    ranked = lookup(
        totals, distribution.select(*peer_keys, total, n_below), [*peer_keys, "total"]
    )
    return lookup(ranked, peer_stats, peer_keys).select(
        "reg_ans",
        *peer_keys,
        total.cast("double"),
        n_peers,
        safe_divide(col("peer_total"), n_peers).alias("peer_mean"),
        "peer_median",
        (n_below / n_peers).alias("share_below"),
        exceeds_mean(total, col("peer_total"), n_peers).alias("above_peers"),
    )


def _compute_company_totals(
    consolidated: DataFrame, attribute: str, period: str
) -> DataFrame:
    """Sum expenses per company, attribute and period, excluding rows where any is unknown."""
    keys = ["reg_ans", attribute, period]
    non_null_claims = consolidated.dropna(subset=[*keys, "valor_despesa"])
    valid_claims = non_null_claims.filter(col(attribute) != NOT_DETERMINED)
    return valid_claims.groupBy(*keys).agg(F.sum("valor_despesa").alias("total"))
