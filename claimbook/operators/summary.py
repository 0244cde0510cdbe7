"""The expense summary: total, mean, standard deviation and count per company name and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, desc, lit, when

from claimbook.functions.moments import (
    stddev_bounds,
    rounded_stddev,
    merge_moments,
    compute_moments,
)
from claimbook.functions.money import rounded_mean, safe_divide, sum_or_zero
from claimbook.operators.joins import lookup
from claimbook.operators.ordering import with_running_sums

SUMMARY_KEYS = ("razao_social", "uf")
ROUNDED_MEASURES = ("total_despesas", "media_trimestral", "desvio_padrao")


def filter_with_name_and_state(consolidated: DataFrame) -> DataFrame:
    """Keep the claims that have a company name and a state. ``ND`` counts as a state."""
    return consolidated.filter((col("razao_social") != "") & col("uf").isNotNull())


def compute_company_state_stats(consolidated: DataFrame) -> DataFrame:
    """Return the exact ``moments`` of the amounts per company name and state.

    Companies with the same name and state are aggregated into one row.
    """
    moments = compute_moments(col("valor_despesa")).alias("moments")
    return filter_with_name_and_state(consolidated).groupBy(*SUMMARY_KEYS).agg(moments)


def merge_stats(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's statistics into the existing ones; ``outcome`` is added, updated or kept."""
    existing_stats, batch_stats = (
        df.select(*SUMMARY_KEYS, "moments", lit(outcome).alias("outcome"))
        for df, outcome in ((existing, "kept"), (batch, "added"))
    )
    outcome = when(count("*") > 1, "updated").otherwise(F.min("outcome"))
    return (
        existing_stats.unionByName(batch_stats)
        .groupBy(*SUMMARY_KEYS)
        .agg(merge_moments(col("moments")).alias("moments"), outcome.alias("outcome"))
    )


def sort_stats_by_total(stats: DataFrame) -> DataFrame:
    """Sort statistics by their unrounded total, descending, then by name and state."""
    return stats.orderBy(desc("moments.total"), *SUMMARY_KEYS)


def round_measures(stats: DataFrame) -> DataFrame:
    """Replace ``moments`` with the output measures, as decimals rounded half-even to cents.

    Despite its name, ``media_trimestral`` is the mean per ledger row.
    """
    moments = col("moments")
    other_columns = [
        column for column in stats.columns if column not in (*SUMMARY_KEYS, "moments")
    ]
    return stats.select(
        *SUMMARY_KEYS,
        bround(moments["total"], 2).alias("total_despesas"),
        rounded_mean(moments["total"], moments["n"]).alias("media_trimestral"),
        rounded_stddev(moments).alias("desvio_padrao"),
        moments["n"].alias("qtd_lancamentos"),
        *other_columns,
    )


def build_expense_summary(stats: DataFrame) -> DataFrame:
    """Return the summary with its rounded measures cast to double for the warehouse schema."""
    double_columns = {
        measure: col(measure).cast("double") for measure in ROUNDED_MEASURES
    }
    return round_measures(stats).withColumns(double_columns)


def ranked_spenders(consolidated: DataFrame, n_headline: int = 5) -> DataFrame:
    """Rank each company name and state by its total, with the cumulative share of all expenses."""
    total = col("total")
    total_agg = sum_or_zero("valor_despesa").alias("total")
    totals = (
        filter_with_name_and_state(consolidated).groupBy(*SUMMARY_KEYS).agg(total_agg)
    )
    order = [total.desc(), *SUMMARY_KEYS]
    return with_running_sums(totals, order, spenders=lit(1), market=total).select(
        col("spenders.so_far").alias("place"),
        *SUMMARY_KEYS,
        total.cast("double").alias("total_despesas"),
        (col("spenders.so_far") <= n_headline).alias("headline"),
        safe_divide(col("market.so_far"), col("market.overall")).alias("running_share"),
    )


def expense_outliers(consolidated: DataFrame, n_stddevs: float = 3) -> DataFrame:
    """Return claims over ``n_stddevs`` standard deviations from their name and state's mean."""
    amount = col("valor_despesa")
    moments = col("moments")
    bounds = (
        compute_company_state_stats(consolidated.filter(amount.isNotNull()))
        .withColumn("band", stddev_bounds(moments, n_stddevs))
        .select(*SUMMARY_KEYS, "moments.n", "moments.total", "band.*")
    )
    z_score = safe_divide(amount * col("n") - col("total"), col("n") * col("deviation"))
    return (
        lookup(consolidated, bounds, SUMMARY_KEYS)
        .filter(~amount.between(col("low"), col("high")))
        .select("line_no", *SUMMARY_KEYS, amount, z_score.alias("z_score"))
    )
