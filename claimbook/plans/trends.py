"""Trends in each company's claim totals by calendar quarter, computed from ``staged_claims``."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import trends
from claimbook.plans.inputs import STAGED_TOTALS_CTE, sql_growth, read_staged_totals


def quarterly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and standard deviation of each company's quarterly totals."""
    return trends.quarterly_statistics(read_staged_totals(spark, data_dir))


QUARTERLY_STATISTICS_SQL = f"""
WITH {STAGED_TOTALS_CTE}
SELECT reg_ans, count(*) AS n_quarters, avg(total) AS mean_total,
    median(total::DOUBLE) AS median_total, coalesce(stddev_samp(total), 0) AS deviation,
    first(trimestre ORDER BY total DESC, quarter) AS peak_quarter
FROM totals GROUP BY reg_ans
"""


def company_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter and year-over-year growth per company and quarter."""
    return trends.company_growth(read_staged_totals(spark, data_dir))


COMPANY_GROWTH_SQL = f"""
WITH {STAGED_TOTALS_CTE}
SELECT t.reg_ans, t.trimestre, t.total::DOUBLE AS total,
    p.total::DOUBLE AS previous_total, y.total::DOUBLE AS year_ago_total,
    CASE WHEN p.total > 1000 THEN {sql_growth("p.total", "t.total")} END AS quarter_growth_pct,
    CASE WHEN y.total > 1000 THEN {sql_growth("y.total", "t.total")} END AS year_growth_pct
FROM totals t
LEFT JOIN totals p ON p.reg_ans = t.reg_ans AND p.quarter = t.quarter - 1
LEFT JOIN totals y ON y.reg_ans = t.reg_ans AND y.quarter = t.quarter - 4
"""


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top companies by expense growth for every pair of quarters."""
    return trends.growth_leaders(read_staged_totals(spark, data_dir))


GROWTH_LEADERS_SQL = f"""
WITH {STAGED_TOTALS_CTE},
growth AS (
    SELECT a.trimestre AS start_quarter, b.trimestre AS end_quarter, reg_ans,
        a.total::DOUBLE AS valor_inicial, b.total::DOUBLE AS valor_final,
        {sql_growth("a.total", "b.total")} AS crescimento_pct
    FROM totals a JOIN totals b USING (reg_ans) WHERE a.quarter < b.quarter AND a.total > 1000)
SELECT start_quarter, end_quarter,
    (row_number() OVER (
        PARTITION BY start_quarter, end_quarter ORDER BY crescimento_pct DESC, reg_ans
    ))::INT AS place,
    reg_ans, valor_inicial, valor_final, crescimento_pct
FROM growth QUALIFY place <= 5
"""


def above_market_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive quarters in which a company is above the market average."""
    return trends.above_market_streaks(read_staged_totals(spark, data_dir))


ABOVE_MARKET_STREAKS_SQL = f"""
WITH {STAGED_TOTALS_CTE},
above AS (
    SELECT * FROM totals WINDOW market AS (PARTITION BY quarter)
    QUALIFY total * count(*) OVER market > sum(total) OVER market),
runs AS (
    SELECT *, quarter - row_number() OVER (PARTITION BY reg_ans ORDER BY quarter) AS run FROM above)
SELECT reg_ans, arg_min(trimestre, quarter) AS first_quarter,
    arg_max(trimestre, quarter) AS last_quarter, count(*) AS n_quarters,
    sum(total)::DOUBLE AS streak_total
FROM runs GROUP BY reg_ans, run HAVING count(*) >= 2
"""


def company_year_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarterly totals into one row per company and year, with a column per quarter."""
    return trends.company_year_sheet(read_staged_totals(spark, data_dir))


COMPANY_YEAR_SHEET_SQL = f"""
WITH {STAGED_TOTALS_CTE}
SELECT reg_ans, (quarter // 4)::INT AS ano,
    max(total::DOUBLE) FILTER (quarter % 4 = 0) AS total_1t,
    max(total::DOUBLE) FILTER (quarter % 4 = 1) AS total_2t,
    max(total::DOUBLE) FILTER (quarter % 4 = 2) AS total_3t,
    max(total::DOUBLE) FILTER (quarter % 4 = 3) AS total_4t,
    count(*) = 4 AS complete
FROM totals GROUP BY ALL
"""


def company_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each company's totals to estimate growth from all quarters."""
    return trends.company_trends(read_staged_totals(spark, data_dir))


COMPANY_TRENDS_SQL = f"""
WITH {STAGED_TOTALS_CTE}
SELECT reg_ans, count(*) AS n_quarters, regr_slope(total, quarter) AS slope,
    avg(total) + slope * (max(quarter) + 1 - avg(quarter)) AS next_total,
    CASE WHEN min(total) < max(total) THEN regr_r2(total, quarter) END AS r_squared
FROM totals GROUP BY reg_ans HAVING count(*) >= 3
"""
