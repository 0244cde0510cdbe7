"""Data quality checks for unmatched, invalid and duplicate claims and for summary exclusions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimbook.jobs import warehouse
from claimbook.operators import quality
from claimbook.plans import inputs
from claimbook.plans.inputs import (
    CLAIMS_CTE,
    COMPANIES_CTE,
    LEDGER_CTE,
    STAGED_CTE,
    sql_tax_status,
    sql_normalize_description,
)
from claimbook.storage import generate_work_path


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consolidated claims and distinct companies by tax ID status."""
    return quality.validation_report(inputs.read_staged(spark, data_dir))


VALIDATION_REPORT_SQL = f"""
WITH {STAGED_CTE}
SELECT {sql_tax_status("cnpj")} AS cnpj_status, count(*) AS n_rows,
    count(DISTINCT reg_ans) AS n_companies
FROM staged GROUP BY ALL
"""


def quarantine_invalid_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine claims by company tax ID, then summarize by quarter and status."""
    claims = inputs.claims(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    routed_claims = warehouse.quarantine_invalid_tax_ids(
        claims, companies, generate_work_path(spark, "screened")
    )
    return routed_claims.groupBy("trimestre", "cnpj_status", "destination").agg(
        count("*").alias("n_rows"), F.sum("valor_despesa").cast("double").alias("total")
    )


QUARANTINE_INVALID_TAX_IDS_SQL = f"""
WITH {CLAIMS_CTE}, {COMPANIES_CTE},
judged AS (SELECT reg_ans, {sql_tax_status("cnpj")} AS status FROM companies)
SELECT trimestre, coalesce(status, 'unmatched') AS cnpj_status,
    if(status = 'valid', 'accepted', 'quarantine') AS destination,
    count(*) AS n_rows, sum(valor_despesa)::DOUBLE AS total
FROM claims LEFT JOIN judged USING (reg_ans) GROUP BY ALL
"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all claims and those with no matching company in the registry."""
    return quality.match_coverage(
        inputs.claims(spark, data_dir), inputs.companies(spark, data_dir)
    )


MATCH_COVERAGE_SQL = f"""
WITH {CLAIMS_CTE}, {COMPANIES_CTE}
SELECT count(*) - count(line_no) AS unmatched, count(*) AS total
FROM claims LEFT JOIN companies USING (reg_ans)
"""


def unmatched_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company keys that have claims but are missing from the registry."""
    claims = inputs.claims(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    return quality.unmatched_companies(claims, companies)


UNMATCHED_COMPANIES_SQL = f"""
WITH {CLAIMS_CTE}, {COMPANIES_CTE}
SELECT reg_ans, count(*) AS n_rows, sum(valor_despesa)::DOUBLE AS total,
    count(DISTINCT trimestre) AS n_quarters, min(row_id) AS first_row_id
FROM claims ANTI JOIN companies USING (reg_ans) GROUP BY ALL
"""


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and amount that each rule excludes from the summary, per quarter."""
    ledger = inputs.read_ledger(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    return quality.reconcile_summary(ledger, companies)


RECONCILE_SUMMARY_SQL = f"""
WITH {LEDGER_CTE}, {COMPANIES_CTE}
SELECT trimestre,
    CASE WHEN NOT is_claim THEN 'not_claim' WHEN line_no IS NULL THEN 'unmatched'
        WHEN razao_social IS NULL THEN 'no_name' WHEN uf IS NULL THEN 'no_state'
        ELSE 'summarized' END AS fate,
    count(*) AS n_rows, sum(valor_despesa)::DOUBLE AS total, count(*) - count(amount) AS n_zeroed
FROM ledger LEFT JOIN companies USING (reg_ans) GROUP BY ALL
"""


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims and the amount by which they inflate the totals."""
    return quality.duplicate_claims(inputs.claims(spark, data_dir))


DUPLICATE_CLAIMS_SQL = f"""
WITH {CLAIMS_CTE}
SELECT min(row_id) AS first_row_id, reg_ans, trimestre, count(*) AS n_rows,
    count(DISTINCT landed_at) AS n_deliveries,
    (sum(valor_despesa) - valor_despesa)::DOUBLE AS excess
FROM claims GROUP BY reg_ans, trimestre, cd_conta_contabil, descricao, valor_despesa
HAVING count(*) > 1
"""


def expenses_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ledger amounts by description to check claim keyword coverage."""
    return quality.expenses_by_description(inputs.read_ledger(spark, data_dir))


EXPENSES_BY_DESCRIPTION_SQL = f"""
WITH {LEDGER_CTE}
SELECT {sql_normalize_description("descricao")} AS wording, is_claim, count(*) AS n_rows,
    count(DISTINCT nullif(reg_ans, '')) AS n_companies, sum(valor_despesa)::DOUBLE AS total
FROM ledger GROUP BY ALL
"""
