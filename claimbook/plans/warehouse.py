"""Build and maintain the warehouse's staging CSVs, company dimension and fact table."""

from pyspark.sql import DataFrame, SparkSession

from claimbook import schemas
from claimbook.jobs import warehouse as jobs
from claimbook.jobs.summary import export_summary
from claimbook.operators import quality, star, summary
from claimbook.operators.ledger import drop_missing_keys
from claimbook.plans import inputs
from claimbook.plans.inputs import COMPANIES_CTE, FACTS_CTE, STAGED_CTE, sql_quarter
from claimbook.plans.summary import SUMMARIZE_EXPENSES_SQL
from claimbook.session import run_concurrently
from claimbook.sinks import warehouse
from claimbook.sinks.handover import csv_export, read_staged_csv
from claimbook.sources.tables import read_table
from claimbook.storage import save_table, generate_work_path

_DIMENSION_CTE = f"""{STAGED_CTE}, dimension AS (
    SELECT reg_ans, cnpj, razao_social, uf, modalidade FROM staged
    QUALIFY line_no = min(line_no) OVER (PARTITION BY reg_ans))"""


def export_consolidated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated claims to a staging CSV and read them back."""
    consolidated_csv = generate_work_path(spark, "consolidated")
    csv_export(
        star.select_consolidated_columns(read_table(spark, data_dir, "staged_claims")),
        consolidated_csv,
    )
    return read_staged_csv(spark, consolidated_csv, schemas.CONSOLIDATED_SCHEMA)


EXPORT_CONSOLIDATED_CSV_SQL = (
    f"WITH {STAGED_CTE} SELECT * EXCLUDE (line_no) FROM staged"
)


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension from each company's first row in the consolidated claims."""
    return star.build_company_dimension(inputs.read_staged(spark, data_dir))


COMPANY_DIMENSION_SQL = f"WITH {_DIMENSION_CTE} SELECT * FROM dimension"


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the SCD Type 2 dimension that tracks company attributes by quarter."""
    history = star.company_history(inputs.read_staged(spark, data_dir))
    return save_table(history, generate_work_path(spark, "company-history"))


COMPANY_HISTORY_SQL = f"""
WITH {STAGED_CTE},
quarters AS (
    SELECT *, [cnpj, razao_social, uf, modalidade] AS attributes
    FROM (SELECT *, {sql_quarter("trimestre")} AS quarter FROM staged)
    WHERE reg_ans IS NOT NULL AND quarter IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY reg_ans, quarter)),
changes AS (
    SELECT *, attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY reg_ans ORDER BY quarter) AS changed
    FROM quarters),
runs AS (
    SELECT reg_ans, version, cnpj, razao_social, uf, modalidade,
        arg_min(trimestre, quarter) AS valid_from, count(*) AS n_quarters
    FROM (SELECT *, (sum(changed::INT) OVER (PARTITION BY reg_ans ORDER BY quarter))::INT AS version
        FROM changes)
    GROUP BY ALL)
SELECT * EXCLUDE (n_quarters),
    lead(valid_from) OVER (PARTITION BY reg_ans ORDER BY version) AS valid_to, n_quarters
FROM runs
"""


def expense_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the fact table of ledger claims, with a gapless sequential surrogate key."""
    facts = star.assign_fact_ids(inputs.claims(spark, data_dir))
    return save_table(facts, generate_work_path(spark, "facts"))


EXPENSE_FACTS_SQL = f"""
WITH {FACTS_CTE}
SELECT row_number() OVER (ORDER BY folder, row_id) AS id,
    reg_ans, trimestre, ano, valor_despesa, descricao
FROM facts
"""


def fact_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join consolidated claims to the dimension so each company has one set of attributes."""
    claims = inputs.read_staged(spark, data_dir)
    facts = claims.select(*schemas.FACT_COLUMNS)
    return star.fact_with_company(facts, star.build_company_dimension(claims))


FACT_WITH_COMPANY_SQL = f"""
WITH {_DIMENSION_CTE}
SELECT reg_ans, trimestre, ano, valor_despesa, descricao, dimension.* EXCLUDE (reg_ans)
FROM staged JOIN dimension USING (reg_ans)
"""


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the older staged facts with the newer ledger facts, keeping duplicates."""
    return star.union_periods(
        inputs.read_staged(spark, data_dir), inputs.read_facts(spark, data_dir)
    )


UNION_PERIODS_SQL = f"""
WITH {STAGED_CTE}, {FACTS_CTE}
SELECT reg_ans, trimestre, ano, valor_despesa, descricao FROM staged
UNION ALL SELECT reg_ans, trimestre, ano, valor_despesa, descricao FROM facts
"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from staging CSVs and return row count, key count and total per table."""
    consolidated_csv = generate_work_path(spark, "consolidated")
    summary_csv = generate_work_path(spark, "summary")
    sorted_claims = read_table(spark, data_dir, "staged_claims").orderBy("line_no")
    stats = summary.compute_company_state_stats(inputs.read_staged(spark, data_dir))
    run_concurrently(
        spark,
        lambda: csv_export(
            star.select_consolidated_columns(sorted_claims), consolidated_csv
        ),
        lambda: export_summary(stats, summary_csv),
    )
    target = warehouse.Warehouse(
        spark,
        warehouse.generate_work_database_name(),
        generate_work_path(spark, "warehouse"),
    )
    jobs.load_tables(target, consolidated_csv, summary_csv)
    return jobs.compute_table_totals(target)


LOAD_WAREHOUSE_SQL = f"""
WITH {_DIMENSION_CTE}
SELECT 'operadoras' AS table_name, count(*) AS n_rows, count(reg_ans) AS n_keys,
    NULL::DOUBLE AS total
FROM dimension
UNION ALL
SELECT 'despesas', count(*), count(DISTINCT reg_ans), sum(valor_despesa)::DOUBLE FROM staged
UNION ALL
SELECT 'despesas_agregadas', count(*), count(DISTINCT razao_social),
    sum(total_despesas::DECIMAL(38, 2))::DOUBLE
FROM ({SUMMARIZE_EXPENSES_SQL})
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected row counts for the registry and warehouse tables without loading them."""
    claims = inputs.read_staged(spark, data_dir)
    return quality.count_table_rows(
        {
            "registry": inputs.companies(spark, data_dir),
            warehouse.COMPANIES_TABLE: star.build_company_dimension(claims),
            warehouse.FACTS_TABLE: claims,
            warehouse.SUMMARY_TABLE: summary.compute_company_state_stats(claims),
        }
    )


LOAD_COUNTS_SQL = f"""
WITH {COMPANIES_CTE}
SELECT 'registry' AS table_name, count(*) AS n_rows FROM companies
UNION ALL SELECT table_name, n_rows FROM ({LOAD_WAREHOUSE_SQL})
"""


def replace_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact partitions covered by newer ledger data and return totals per period."""
    table_path = generate_work_path(spark, "facts")
    warehouse.replace_periods(inputs.read_staged(spark, data_dir), table_path)
    return jobs.replace_quarters(inputs.read_facts(spark, data_dir), table_path)


REPLACE_QUARTERS_SQL = f"""
WITH {STAGED_CTE}, {FACTS_CTE},
periods AS (
    SELECT ano, trimestre, 'kept' AS side, count(*) AS n_rows, sum(valor_despesa) AS total
    FROM staged GROUP BY ano, trimestre
    UNION ALL
    SELECT ano, trimestre, 'added', count(*), sum(valor_despesa) FROM facts GROUP BY ano, trimestre)
SELECT ano, trimestre, if(count(*) OVER same > 1, 'replaced', side) AS origin, n_rows,
    total::DOUBLE AS total
FROM periods WINDOW same AS (PARTITION BY ano, trimestre)
QUALIFY side = min(side) OVER same
"""


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current registry into the dimension and return it with each company's outcome."""
    table_path = generate_work_path(spark, "dimension")
    jobs.upsert_companies(
        drop_missing_keys(
            star.build_company_dimension(inputs.read_staged(spark, data_dir))
        ),
        table_path,
    )
    return jobs.upsert_companies(
        drop_missing_keys(inputs.companies(spark, data_dir)), table_path
    )


UPSERT_COMPANIES_SQL = f"""
WITH {_DIMENSION_CTE}, {COMPANIES_CTE}
SELECT reg_ans, c.cnpj, c.razao_social, c.uf, c.modalidade,
    CASE WHEN d.reg_ans IS NULL THEN 'inserted'
        WHEN [c.cnpj, c.razao_social, c.uf, c.modalidade]
            IS DISTINCT FROM [d.cnpj, d.razao_social, d.uf, d.modalidade] THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM companies c LEFT JOIN dimension d USING (reg_ans) WHERE reg_ans <> ''
UNION ALL
SELECT *, 'retained' FROM dimension ANTI JOIN companies USING (reg_ans) WHERE reg_ans IS NOT NULL
"""
