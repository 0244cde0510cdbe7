"""The three standard reports on ledger claims and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import reports
from claimbook.operators.reports import DEFAULT_OPTIONS, ReportOptions, cast_to_double
from claimbook.plans import inputs
from claimbook.plans.inputs import (
    COMPANIES_CTE,
    FACT_TOTALS_CTE,
    sql_growth,
    sql_mean_cents,
)

_PAIRS_CTE = f"""{FACT_TOTALS_CTE}, pairs AS (
    SELECT reg_ans, a.total AS start_total, b.total AS end_total
    FROM totals a JOIN totals b USING (reg_ans)
    WHERE a.trimestre = '1T2025' AND b.trimestre = '3T2025')"""
_STATES_CTE = f"""{FACT_TOTALS_CTE}, {COMPANIES_CTE}, states AS (
    SELECT uf, sum(valor_despesa) AS total, count(*) AS n_rows,
        count(DISTINCT reg_ans) AS n_companies
    FROM facts JOIN companies USING (reg_ans) WHERE uf <> 'ND' GROUP BY uf)"""
_MARKET_CTE = f"""{FACT_TOTALS_CTE}, compared AS (
    SELECT *, avg(total) OVER market AS media_mercado,
        total * count(*) OVER market > sum(total) OVER market AS is_above
    FROM totals WHERE trimestre IS NOT NULL WINDOW market AS (PARTITION BY trimestre))"""


def _sql_currency(cents: str) -> str:
    reais = f"(abs({cents}) // 100)::HUGEINT"
    centavos = f"(abs({cents}) % 100)::BIGINT"
    return f"format('R$ {{}}{{:,}}.{{:02d}}', if({cents} < 0, '-', ''), {reais}, {centavos})"


def quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total claim expenses per company and quarter."""
    return cast_to_double(inputs.read_fact_totals(spark, data_dir), "total")


QUARTER_TOTALS_SQL = (
    f"WITH {FACT_TOTALS_CTE} SELECT * REPLACE (total::DOUBLE AS total) FROM totals"
)


def period_pairs(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the start and end quarter totals for companies with claims in both quarters."""
    pairs = reports.pair_period_totals(
        inputs.read_fact_totals(spark, data_dir), options.start, options.end
    )
    return cast_to_double(pairs, "valor_inicial", "valor_final")


PERIOD_PAIRS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT reg_ans, start_total::DOUBLE AS valor_inicial, end_total::DOUBLE AS valor_final FROM pairs
"""


def top_growth(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the companies with the highest claim expense growth between two quarters."""
    totals = inputs.read_fact_totals(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    return reports.top_growth(totals, companies, options)


TOP_GROWTH_SQL = f"""
WITH {_PAIRS_CTE}, {COMPANIES_CTE},
growth AS (
    SELECT reg_ans, razao_social, start_total::DOUBLE AS valor_inicial,
        end_total::DOUBLE AS valor_final,
        {sql_growth("start_total", "end_total")} AS crescimento_pct
    FROM pairs LEFT JOIN companies USING (reg_ans) WHERE start_total > 1000)
SELECT (row_number() OVER (ORDER BY crescimento_pct DESC, reg_ans))::INT AS place, *
FROM growth QUALIFY place <= 5
"""


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total claim expenses per state, with the means per ledger row and per company."""
    totals = reports.compute_company_totals(inputs.read_facts(spark, data_dir))
    states = reports.compute_state_totals(totals, inputs.companies(spark, data_dir))
    return cast_to_double(states, "total_despesas")


STATE_TOTALS_SQL = f"""
WITH {_STATES_CTE}
SELECT uf, total::DOUBLE AS total_despesas, n_companies,
    total::DOUBLE / n_rows AS media_por_lancamento,
    total::DOUBLE / n_companies AS media_por_operadora
FROM states
"""


def top_states(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the states with the highest claim expenses, including currency-formatted amounts."""
    totals = reports.compute_company_totals(inputs.read_facts(spark, data_dir))
    return reports.top_states(totals, inputs.companies(spark, data_dir), options)


TOP_STATES_SQL = f"""
WITH {_STATES_CTE}
SELECT (row_number() OVER (ORDER BY total DESC, uf))::INT AS place, uf,
    total::DOUBLE AS total_despesas,
    total::DOUBLE / n_rows AS media_por_lancamento,
    total::DOUBLE / n_companies AS media_por_operadora,
    {_sql_currency(sql_mean_cents("total", "1"))} AS total_texto,
    {_sql_currency(sql_mean_cents("total", "n_companies"))} AS media_texto
FROM states QUALIFY place <= 5
"""


def market_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean company total per quarter and the number of companies above it."""
    return reports.market_average(inputs.read_fact_totals(spark, data_dir))


MARKET_AVERAGE_SQL = f"""
WITH {_MARKET_CTE}
SELECT trimestre, count(*) AS n_companies, sum(total)::DOUBLE AS total,
    avg(total) AS media_mercado, count(*) FILTER (is_above) AS n_above
FROM compared GROUP BY trimestre
"""


def above_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company totals above their quarter's market average, with the excess amount."""
    return cast_to_double(
        reports.filter_above_market(inputs.read_fact_totals(spark, data_dir)), "total"
    )


ABOVE_MARKET_SQL = f"""
WITH {_MARKET_CTE}
SELECT reg_ans, trimestre, total::DOUBLE AS total, n_rows, media_mercado,
    total - media_mercado AS excess
FROM compared WHERE is_above
"""


def consistent_companies(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return companies above the market average in at least two quarters, with their names."""
    consistent = reports.consistent_companies(
        inputs.read_fact_totals(spark, data_dir), options
    )
    enriched = consistent.join(inputs.companies(spark, data_dir), "reg_ans", "left")
    return enriched.select("reg_ans", "razao_social", "n_above", "n_quarters", "excess")


CONSISTENT_COMPANIES_SQL = f"""
WITH {_MARKET_CTE}, {COMPANIES_CTE}
SELECT reg_ans, razao_social, count(*) FILTER (is_above) AS n_above, count(*) AS n_quarters,
    sum(total - media_mercado) FILTER (is_above) AS excess
FROM compared LEFT JOIN companies USING (reg_ans) GROUP BY ALL HAVING n_above >= 2
"""


def consistent_count(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the companies above the market average in at least two quarters."""
    return reports.consistent_count(inputs.read_fact_totals(spark, data_dir), options)


CONSISTENT_COUNT_SQL = f"""
SELECT count(*) AS qtd_operadoras_consistentes FROM ({CONSISTENT_COMPANIES_SQL})
"""
