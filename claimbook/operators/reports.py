"""The three standard reports (growth, states, consistency) and their underlying aggregates.

Facts are aggregated per company and quarter before any join, so large companies do not cause
shuffle skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from claimbook.functions.money import (
    currency_text,
    exceeds_mean,
    growth_percent,
    rounded_mean,
    safe_divide,
)
from claimbook.operators.joins import lookup
from claimbook.operators.ordering import get_top_n
from claimbook.schemas import NOT_DETERMINED
from claimbook.storage import checkpoint

# Growth from a base at or below this amount is not meaningful and is not reported.
MIN_GROWTH_BASE = 1000


@dataclass(frozen=True)
class ReportOptions:
    """Comparison periods, thresholds and row limit for the standard reports."""

    start: str = "1T2025"
    end: str = "3T2025"
    min_base: float = MIN_GROWTH_BASE
    n_rows: int = 5
    min_quarters: int = 2


DEFAULT_OPTIONS = ReportOptions()


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal columns to double for output. Apply after all comparisons and rounding."""
    return df.withColumns({column: col(column).cast("double") for column in columns})


def format_currency(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add currency strings such as ``R$ 1,234.50``. ``columns`` maps target to source column."""
    return df.withColumns(
        {target: currency_text(col(source)) for target, source in columns.items()}
    )


def compute_company_totals(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum and count the amounts per company and ``extra_keys``, as ``total`` and ``n_rows``."""
    return facts.groupBy("reg_ans", *extra_keys).agg(
        F.sum("valor_despesa").alias("total"), F.count("valor_despesa").alias("n_rows")
    )


def quarter_totals(facts: DataFrame) -> DataFrame:
    """Sum and count the facts per company and quarter label. Nulls in either key form a group."""
    return compute_company_totals(facts, "trimestre")


def pair_period_totals(totals: DataFrame, start: str, end: str) -> DataFrame:
    """Pivot each company's totals for two quarters into columns. Drop companies missing either."""
    quarter = col("trimestre")
    total = col("total")
    return (
        totals.filter(quarter.isin(start, end))
        .groupBy("reg_ans")
        .agg(
            F.max(when(quarter == start, total)).alias("valor_inicial"),
            F.max(when(quarter == end, total)).alias("valor_final"),
        )
        .dropna()
    )


def top_growth(
    totals: DataFrame, companies: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank companies by the rounded growth of their total between two quarters.

    Negative growth is included. Keys with no matching company are kept with a null name.
    """
    start_total = col("valor_inicial")
    end_total = col("valor_final")
    order = [desc("crescimento_pct"), "reg_ans"]
    growth = (
        pair_period_totals(totals, options.start, options.end)
        .filter(start_total > options.min_base)
        .withColumn("crescimento_pct", growth_percent(start_total, end_total))
    )
    with_names = growth.join(
        companies.select("reg_ans", "razao_social"), "reg_ans", "left"
    )
    report_rows = with_names.select(
        "reg_ans", "razao_social", start_total, end_total, "crescimento_pct"
    )
    top_companies = get_top_n(report_rows, order, options.n_rows)
    return cast_to_double(
        top_companies, "valor_inicial", "valor_final", "crescimento_pct"
    )


def compute_state_totals(totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Sum expenses per state, with the means per ledger row and per company.

    ``totals`` may be per company or per company and quarter. Rows with no known state are dropped.
    """
    company_totals = totals.groupBy("reg_ans").agg(
        F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows")
    )
    company_states = companies.filter(col("uf") != NOT_DETERMINED).select(
        "reg_ans", "uf"
    )
    total, n_companies = F.sum("total"), F.count("*")
    return (
        company_totals.join(company_states, "reg_ans")
        .groupBy("uf")
        .agg(
            total.alias("total_despesas"),
            n_companies.alias("n_companies"),
            safe_divide(total, F.sum("n_rows")).alias("media_por_lancamento"),
            safe_divide(total, n_companies).alias("media_por_operadora"),
        )
    )


def top_states(
    totals: DataFrame, companies: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the top states by expenses, with formatted total and mean per company."""
    state_totals = compute_state_totals(totals, companies)
    top_states = get_top_n(state_totals, [desc("total_despesas"), "uf"], options.n_rows)
    exact_mean = rounded_mean(col("total_despesas"), col("n_companies"))
    formatted = format_currency(
        top_states.withColumn("mean", exact_mean),
        {"total_texto": "total_despesas", "media_texto": "mean"},
    )
    return cast_to_double(formatted.drop("mean", "n_companies"), "total_despesas")


def compare_to_market(totals: DataFrame) -> DataFrame:
    """Compare each total with ``media_mercado``, the mean of the company totals in its quarter.

    ``is_above`` flags totals strictly above the mean, and ``excess`` is the total minus the mean.
    Rows without a quarter label are dropped.
    """
    totals = checkpoint(totals)
    total = col("total")
    market_total = col("market_total")
    n_companies = col("n_companies")
    market_stats = totals.groupBy("trimestre").agg(
        F.sum(total).alias("market_total"), F.count(total).alias("n_companies")
    )
    return lookup(totals, market_stats, ["trimestre"]).select(
        *totals.columns,
        safe_divide(market_total, n_companies).alias("media_mercado"),
        exceeds_mean(total, market_total, n_companies).alias("is_above"),
        safe_divide(total * n_companies - market_total, n_companies).alias("excess"),
    )


def filter_above_market(totals: DataFrame) -> DataFrame:
    """Keep the totals that are strictly above their quarter's market mean."""
    return compare_to_market(totals).filter("is_above").drop("is_above")


def market_average(totals: DataFrame) -> DataFrame:
    """Return each quarter's company count, total, mean and number of companies above the mean."""
    total = F.sum("total")
    n_companies = F.count("total")
    return (
        compare_to_market(totals)
        .groupBy("trimestre")
        .agg(
            n_companies.alias("n_companies"),
            total.cast("double").alias("total"),
            safe_divide(total, n_companies).alias("media_mercado"),
            count_if("is_above").alias("n_above"),
        )
    )


def consistent_companies(
    totals: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the companies above the market mean in at least ``options.min_quarters`` quarters.

    The quarters need not be consecutive. Claims without a key are grouped as one company.
    """
    return (
        compare_to_market(totals)
        .groupBy("reg_ans")
        .agg(
            count_if("is_above").alias("n_above"),
            F.count("*").alias("n_quarters"),
            F.sum(when(col("is_above"), col("excess"))).alias("excess"),
        )
        .filter(col("n_above") >= options.min_quarters)
    )


def consistent_count(
    totals: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the companies from :func:`consistent_companies`. Always returns one row."""
    count = F.count("*").alias("qtd_operadoras_consistentes")
    return consistent_companies(totals, options).agg(count)


def build_report_lines(
    facts: DataFrame, companies: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build all three reports in a single pass over the facts.

    The output columns are ``report, place, subject, razao_social, measure``.
    """
    totals = checkpoint(quarter_totals(facts))
    growth_report = top_growth(totals, companies, options).select(
        lit("top_growth").alias("report"),
        "place",
        col("reg_ans").alias("subject"),
        "razao_social",
        col("crescimento_pct").alias("measure"),
    )
    states_report = top_states(totals, companies, options).select(
        lit("top_states").alias("report"),
        "place",
        col("uf").alias("subject"),
        col("total_despesas").alias("measure"),
    )
    consistency_report = consistent_count(totals, options).select(
        lit("consistent_count").alias("report"),
        lit(1).alias("place"),
        col("qtd_operadoras_consistentes").cast("double").alias("measure"),
    )
    report_rows = growth_report.unionByName(states_report, allowMissingColumns=True)
    return report_rows.unionByName(consistency_report, allowMissingColumns=True)
