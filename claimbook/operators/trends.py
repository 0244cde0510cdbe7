"""Time-series analysis of claim totals per company.

All operators build on :func:`compute_calendar_totals`, so per-company windows and arrays hold one
entry per calendar quarter regardless of the number of ledger rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from claimbook.functions.money import growth_percent, safe_divide
from claimbook.functions.periods import (
    quarter_index,
    quarter_label,
    quarter_of_year,
    year_from_quarter_index,
)
from claimbook.operators.ordering import get_top_n_per_group
from claimbook.operators.reports import (
    MIN_GROWTH_BASE,
    filter_above_market,
    cast_to_double,
    quarter_totals,
)


def compute_calendar_totals(facts: DataFrame) -> DataFrame:
    """Return ``reg_ans, trimestre, total, quarter`` for non-null keys and valid quarters."""
    totals = quarter_totals(facts).drop("n_rows")
    return totals.withColumn("quarter", quarter_index(col("trimestre"))).dropna()


def get_lagged_total(n_quarters: int) -> Column:
    """Return the company's total exactly ``n_quarters`` earlier, or null if it is missing."""
    lag_window = (
        Window.partitionBy("reg_ans")
        .orderBy("quarter")
        .rangeBetween(-n_quarters, -n_quarters)
    )
    return F.max("total").over(lag_window)


def quarterly_statistics(totals: DataFrame) -> DataFrame:
    """Compute the mean, median, sample standard deviation and peak quarter per company."""
    company_stats = totals.groupBy("reg_ans").agg(
        count("*").alias("n_quarters"),
        F.sum("total").alias("total"),
        sort_array(collect_list("total")).alias("ascending"),
        coalesce(stddev_samp("total"), lit(0.0)).alias("deviation"),
        max_by("trimestre", struct("total", -col("quarter"))).alias("peak_quarter"),
    )
    n = col("n_quarters")
    lower, upper = (get("ascending", (middle / 2).cast("int")) for middle in (n - 1, n))
    return company_stats.select(
        "reg_ans",
        n,
        safe_divide(col("total"), n).alias("mean_total"),
        safe_divide(lower + upper, lit(2)).alias("median_total"),
        "deviation",
        "peak_quarter",
    )


def company_growth(totals: DataFrame, min_base: float = MIN_GROWTH_BASE) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth per company."""

    def growth_since(base_col: str) -> Column:
        return when(
            col(base_col) > min_base, growth_percent(col(base_col), col("total"))
        )

    lag_cols = {
        "previous_total": get_lagged_total(1),
        "year_ago_total": get_lagged_total(4),
    }
    growth_cols = {
        "quarter_growth_pct": growth_since("previous_total"),
        "year_growth_pct": growth_since("year_ago_total"),
    }
    growth = totals.withColumns(lag_cols).withColumns(growth_cols).drop("quarter")
    return cast_to_double(growth, "total", *lag_cols, *growth_cols)


def growth_leaders(
    totals: DataFrame, min_base: float = MIN_GROWTH_BASE, n: int = 5
) -> DataFrame:
    """Return the top ``n`` companies by growth for each pair of start and end quarters."""
    desc_window = Window.partitionBy("reg_ans").orderBy(desc("quarter"))
    later_totals = collect_list(
        struct(col("trimestre").alias("end_quarter"), col("total").alias("valor_final"))
    ).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    start = col("valor_inicial")
    end = col("valor_final")
    growth = (
        totals.withColumn("ends", later_totals)
        .withColumnsRenamed({"trimestre": "start_quarter", "total": "valor_inicial"})
        .filter(start > min_base)
        .select("reg_ans", "start_quarter", start, inline("ends"))
        .withColumn("crescimento_pct", growth_percent(start, end))
    )
    group_cols = ("start_quarter", "end_quarter")
    measures = ("valor_inicial", "valor_final", "crescimento_pct")
    top_companies = get_top_n_per_group(
        growth, group_cols, [desc("crescimento_pct"), "reg_ans"], n
    )
    return cast_to_double(
        top_companies.select(*group_cols, "place", "reg_ans", *measures), *measures
    )


def above_market_streaks(totals: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Find streaks of consecutive quarters in which a company exceeds the market mean."""
    # Gaps and islands: the quarter index minus the row number is constant within a streak.
    streak_id = col("quarter") - row_number().over(
        Window.partitionBy("reg_ans").orderBy("quarter")
    )
    return (
        filter_above_market(totals)
        .withColumn("run", streak_id)
        .groupBy("reg_ans", "run")
        .agg(
            quarter_label(F.min("quarter")).alias("first_quarter"),
            quarter_label(F.max("quarter")).alias("last_quarter"),
            count("*").alias("n_quarters"),
            F.sum("total").cast("double").alias("streak_total"),
        )
        .filter(col("n_quarters") >= min_quarters)
        .drop("run")
    )


def company_year_sheet(totals: DataFrame) -> DataFrame:
    """Pivot totals to one row per company and year, with one column per quarter."""
    quarter = col("quarter")
    quarter_cols = (
        F.max(when(quarter_of_year(quarter) == n, col("total").cast("double"))).alias(
            f"total_{n}t"
        )
        for n in (1, 2, 3, 4)
    )
    per_year = totals.groupBy("reg_ans", year_from_quarter_index(quarter).alias("ano"))
    return per_year.agg(*quarter_cols, (count("*") == 4).alias("complete"))


def company_trends(totals: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares linear trend per company, preserving gaps on the time axis."""
    time = col("quarter").cast("bigint")
    total = col("total")
    n = count("*")
    # Both terms use exact arithmetic, so a company with no trend gets a slope of exactly 0.
    scaled_covariance = n * F.sum(time * total) - F.sum(time) * F.sum(total)
    scaled_time_variance = n * F.sum(time * time) - F.sum(time) * F.sum(time)
    slope = safe_divide(scaled_covariance, scaled_time_variance)
    r_squared = try_divide(
        slope * slope * scaled_time_variance / (n * n), var_pop(total)
    )
    return (
        totals.groupBy("reg_ans")
        .agg(
            n.alias("n_quarters"),
            slope.alias("slope"),
            (
                safe_divide(F.sum(total), n) + slope * (F.max(time) + 1 - avg(time))
            ).alias("next_total"),
            when(F.min(total) < F.max(total), r_squared).alias("r_squared"),
        )
        .filter(col("n_quarters") >= min_quarters)
    )
