"""Expense summary of ``staged_claims``, grouped by company name and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimbook.jobs import summary as jobs
from claimbook.operators import star, summary
from claimbook.plans import inputs
from claimbook.plans.inputs import STAGED_CTE, sql_mean_cents
from claimbook.sinks.handover import csv_export
from claimbook.sources.tables import read_table
from claimbook.storage import generate_work_path

_NAMED_CTE = f"""{STAGED_CTE},
    named AS (SELECT * FROM staged WHERE razao_social IS NOT NULL AND uf IS NOT NULL)"""
_MEASURES_SQL = f"""
    coalesce({sql_mean_cents("sum(valor_despesa)", "1")} / 100, 0) AS total_despesas,
    {sql_mean_cents("sum(valor_despesa)", "count(valor_despesa)")} / 100 AS media_trimestral,
    coalesce(round_even(round(stddev_samp(valor_despesa) * 100, 6), 0) / 100, 0) AS desvio_padrao,
    count(valor_despesa) AS qtd_lancamentos"""


def named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims included in the summary: those with a non-null company name and state."""
    return summary.filter_with_name_and_state(inputs.read_staged(spark, data_dir))


NAMED_ROWS_SQL = f"WITH {_NAMED_CTE} SELECT * FROM named"


def summarize_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, mean, standard deviation and count per name and state via staging CSVs."""
    consolidated_csv = generate_work_path(spark, "consolidated")
    csv_export(
        star.select_consolidated_columns(read_table(spark, data_dir, "staged_claims")),
        consolidated_csv,
    )
    return jobs.summarize_expenses(
        spark, consolidated_csv, generate_work_path(spark, "summary")
    )


SUMMARIZE_EXPENSES_SQL = f"""
WITH {_NAMED_CTE} SELECT razao_social, uf, {_MEASURES_SQL} FROM named GROUP BY razao_social, uf
"""


def refresh_summary(
    spark: SparkSession, data_dir: str, new_year: int = 2023
) -> DataFrame:
    """Store the summary of claims before ``new_year``, then merge newer claims incrementally."""
    claims = inputs.read_staged(spark, data_dir)
    is_new = col("ano") >= new_year
    store = jobs.SummaryStore(spark, generate_work_path(spark, "summary-store"))
    store.add_batch(f"before {new_year}", claims.filter(col("ano").isNull() | ~is_new))
    store.add_batch(f"from {new_year}", claims.filter(is_new))
    return store.summary()


REFRESH_SUMMARY_SQL = f"""
WITH {_NAMED_CTE}
SELECT razao_social, uf, {_MEASURES_SQL},
    CASE count(*) FILTER (ano >= 2023) WHEN 0 THEN 'kept' WHEN count(*) THEN 'added'
        ELSE 'updated' END AS outcome
FROM named GROUP BY razao_social, uf
"""


def ranked_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank name and state groups by expenses, with a top-five flag and cumulative market share."""
    return summary.ranked_spenders(inputs.read_staged(spark, data_dir))


RANKED_SPENDERS_SQL = f"""
WITH {_NAMED_CTE},
totals AS (
    SELECT razao_social, uf, coalesce(sum(valor_despesa), 0) AS total FROM named GROUP BY ALL)
SELECT row_number() OVER ranking AS place, razao_social, uf, total::DOUBLE AS total_despesas,
    row_number() OVER ranking <= 5 AS headline,
    sum(total) OVER ranking / nullif(sum(total) OVER (), 0) AS running_share
FROM totals WINDOW ranking AS (ORDER BY total DESC, razao_social, uf)
"""


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with an absolute z-score above 3 within their company name and state."""
    return summary.expense_outliers(inputs.read_staged(spark, data_dir))


EXPENSE_OUTLIERS_SQL = f"""
WITH {_NAMED_CTE}
SELECT line_no, razao_social, uf, valor_despesa,
    (valor_despesa - avg(valor_despesa) OVER alike)
        / nullif(stddev_samp(valor_despesa) OVER alike, 0) AS z_score
FROM named WINDOW alike AS (PARTITION BY razao_social, uf)
QUALIFY round(abs(z_score), 10) > 3
"""
