"""Exact, approximate and sampled market queries by state, company type and quarter."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import estimates, market
from claimbook.plans.inputs import STAGED_CTE, read_staged
from claimbook.sources.tables import read_table
from claimbook.storage import save_table, generate_work_path


def _build_totals_cte(dimension_col: str, period_col: str) -> str:
    return f"""{STAGED_CTE}, totals AS (
    SELECT reg_ans, {dimension_col}, {period_col}, sum(valor_despesa) AS spent FROM staged
    WHERE {dimension_col} <> 'ND' AND {period_col} IS NOT NULL
        AND reg_ans IS NOT NULL AND valor_despesa IS NOT NULL
    GROUP BY ALL)"""


def expense_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of expense totals by state, company type and quarter."""
    return save_table(
        market.expense_cube(read_staged(spark, data_dir)),
        generate_work_path(spark, "cube"),
    )


EXPENSE_CUBE_SQL = f"""
WITH {STAGED_CTE}
SELECT grouping(uf, modalidade, trimestre)::INT AS rolled_up, uf, modalidade, trimestre,
    count(*) AS n_rows, count(DISTINCT reg_ans) AS n_companies,
    sum(valor_despesa)::DOUBLE AS total, total / nullif(n_companies, 0) AS media_por_operadora
FROM staged GROUP BY CUBE (uf, modalidade, trimestre) HAVING count(*) > 0
"""


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by expenses per state and year, with their market share."""
    return market.state_leaders(read_staged(spark, data_dir))


STATE_LEADERS_SQL = f"""
WITH {_build_totals_cte("uf", "ano")}
SELECT uf, ano,
    (row_number() OVER (PARTITION BY uf, ano ORDER BY spent DESC, reg_ans))::INT AS place,
    reg_ans, spent::DOUBLE AS total,
    spent / nullif(sum(spent) OVER (PARTITION BY uf, ano), 0) AS share
FROM totals QUALIFY place <= 5
"""


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration metrics for claim expenses per state and quarter."""
    return market.market_concentration(read_staged(spark, data_dir))


MARKET_CONCENTRATION_SQL = f"""
WITH {_build_totals_cte("uf", "trimestre")},
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(spent) OVER ranking AS running,
        sum(spent) OVER (PARTITION BY uf, trimestre) AS whole
    FROM totals WHERE spent > 0
    WINDOW ranking AS (PARTITION BY uf, trimestre ORDER BY spent DESC, reg_ans))
SELECT uf, trimestre, count(*) AS n_companies, sum(spent)::DOUBLE AS total,
    sum(spent / whole) FILTER (place <= 5) AS top5_share, sum((spent / whole) ** 2) AS hhi,
    min(place) FILTER (2 * running >= whole) AS n_for_half
FROM ranked GROUP BY uf, trimestre
"""


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's quarterly total with peers of the same company type."""
    return market.peer_comparison(read_staged(spark, data_dir))


PEER_COMPARISON_SQL = f"""
WITH {_build_totals_cte("modalidade", "trimestre")}
SELECT reg_ans, modalidade, trimestre, spent::DOUBLE AS total, count(*) OVER peers AS n_peers,
    avg(spent) OVER peers AS peer_mean, median(spent::DOUBLE) OVER peers AS peer_median,
    (rank() OVER (PARTITION BY modalidade, trimestre ORDER BY spent) - 1)
        / count(*) OVER peers AS share_below,
    spent * count(*) OVER peers > sum(spent) OVER peers AS above_peers
FROM totals WINDOW peers AS (PARTITION BY modalidade, trimestre)
"""


def approx_state_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per state, per year and overall from persisted sketches."""
    sketches = estimates.build_company_sketches(read_staged(spark, data_dir))
    return estimates.estimate_distinct_companies(
        save_table(sketches, generate_work_path(spark, "sketches"))
    )


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claim amounts per company type and quarter."""
    return estimates.estimate_expense_quantiles(read_staged(spark, data_dir))


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of the most frequent ledger descriptions to check keyword coverage."""
    return estimates.find_frequent_descriptions(
        read_table(spark, data_dir, "ledger_rows")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 1% sample of claims, stratified by state and quarter."""
    return estimates.draw_audit_sample(read_staged(spark, data_dir))
