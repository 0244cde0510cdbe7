"""Claim, amount and filing queries over the parsed but uncleaned ``ledger_rows`` table."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import accounts, filings, ledger, star
from claimbook.plans import inputs
from claimbook.plans.inputs import (
    CLAIMS_CTE,
    COMPANIES_CTE,
    LEDGER_CTE,
    sql_quarter,
    sql_strip,
)
from claimbook.schemas import FACT_COLUMNS
from claimbook.sources.tables import read_table
from claimbook.storage import save_table, generate_work_path


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's raw registry number and normalized company key."""
    raw_ledger = read_table(spark, data_dir, "ledger_rows")
    return ledger.normalize_keys(
        raw_ledger.select("row_id", raw_ledger.reg_ans.alias("written"), "reg_ans")
    )


NORMALIZE_KEYS_SQL = f"""
WITH {LEDGER_CTE}
SELECT row_id, ledger_rows.reg_ans AS written, ledger.reg_ans
FROM ledger JOIN ledger_rows USING (row_id)
"""


def tag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw-zone folder and parse the reporting period from the folder name."""
    folder_counts = read_table(spark, data_dir, "ledger_rows").groupBy("folder").count()
    return ledger.tag_period(folder_counts.withColumnRenamed("count", "n_rows"))


TAG_PERIOD_SQL = f"""
WITH {LEDGER_CTE} SELECT folder, count(*) AS n_rows, trimestre, ano FROM ledger GROUP BY ALL
"""


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse closing balances as decimals, distinguishing unparseable values from true zeros."""
    raw_ledger = read_table(spark, data_dir, "ledger_rows")
    amounts = ledger.normalize_amounts(raw_ledger, target="valor", status="status")
    return amounts.select("row_id", "valor", "status")


NORMALIZE_AMOUNTS_SQL = f"""
WITH {LEDGER_CTE}
SELECT row_id, valor_despesa AS valor,
    CASE WHEN amount_text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable'
        ELSE 'ok' END AS status
FROM ledger
"""


def claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned ledger rows that match the claim keywords, with their account codes."""
    return inputs.claims(spark, data_dir).select(
        "row_id", "cd_conta_contabil", *FACT_COLUMNS
    )


CLAIM_ROWS_SQL = f"""
WITH {CLAIMS_CTE}
SELECT row_id, cd_conta_contabil, reg_ans, trimestre, ano, valor_despesa, descricao FROM claims
"""


def consolidate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated table of cleaned claims enriched with company attributes."""
    companies = star.build_company_lookup(inputs.companies(spark, data_dir))
    enriched = star.enrich_ledger(inputs.claims(spark, data_dir), companies)
    consolidated = star.select_consolidated_columns(enriched, "row_id")
    return save_table(consolidated, generate_work_path(spark, "consolidated"))


CONSOLIDATE_LEDGER_SQL = f"""
WITH {CLAIMS_CTE}, {COMPANIES_CTE}
SELECT row_id, reg_ans,
    if(line_no IS NULL, 'N/A', cnpj) AS cnpj,
    if(line_no IS NULL, 'N/A', razao_social) AS razao_social,
    if(line_no IS NULL, 'ND', uf) AS uf,
    if(line_no IS NULL, 'ND', modalidade) AS modalidade,
    trimestre, ano, valor_despesa, descricao
FROM claims LEFT JOIN companies USING (reg_ans)
"""


def apply_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current claims table from the latest filing per company and quarter."""
    current_claims = filings.apply_refilings(inputs.read_ledger(spark, data_dir))
    return save_table(current_claims, generate_work_path(spark, "current-claims"))


APPLY_REFILINGS_SQL = f"""
WITH {LEDGER_CTE}
SELECT row_id, reg_ans, trimestre, valor_despesa, descricao,
    count(DISTINCT landed_at) OVER filed AS n_filings
FROM ledger WHERE reg_ans <> '' AND trimestre <> 'N/A'
WINDOW filed AS (PARTITION BY reg_ans, trimestre)
QUALIFY is_claim AND landed_at = max(landed_at) OVER filed
"""


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered companies whose missing quarterly filings exclude them from comparisons."""
    return filings.filing_gaps(
        inputs.read_ledger(spark, data_dir), inputs.companies(spark, data_dir)
    )


FILING_GAPS_SQL = f"""
WITH {LEDGER_CTE}, {COMPANIES_CTE},
filed AS (
    SELECT * FROM (
        SELECT DISTINCT reg_ans, trimestre, {sql_quarter("trimestre")} AS quarter FROM ledger)
    WHERE quarter IS NOT NULL),
expected AS (SELECT DISTINCT trimestre, quarter FROM filed),
due AS (
    SELECT reg_ans, razao_social, unnest((SELECT list(quarter) FROM expected)) AS quarter
    FROM companies WHERE reg_ans <> '')
SELECT reg_ans, razao_social, (SELECT count(*) FROM expected) - count(*) AS n_filed,
    count(*) AS n_missing, string_agg(trimestre, ',' ORDER BY quarter) AS missing_quarters
FROM due ANTI JOIN filed USING (reg_ans, quarter) JOIN expected USING (quarter)
GROUP BY reg_ans, razao_social
"""


def leaf_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claims with and without the subtotal accounts that keyword matching double-counts."""
    return filings.leaf_account_totals(inputs.read_ledger(spark, data_dir))


LEAF_ACCOUNT_TOTALS_SQL = f"""
WITH {LEDGER_CTE},
coded AS (SELECT *, {sql_strip("cd_conta_contabil")} AS code FROM ledger WHERE reg_ans <> ''),
subtotals AS (
    SELECT *, true AS is_subtotal
    FROM (SELECT DISTINCT reg_ans, trimestre, landed_at, code FROM coded WHERE code <> '')
    QUALIFY starts_with(
        lead(code) OVER (PARTITION BY reg_ans, trimestre, landed_at ORDER BY code), code))
SELECT reg_ans, trimestre, sum(valor_despesa)::DOUBLE AS total_all,
    sum(if(is_subtotal, 0, valor_despesa))::DOUBLE AS total_leaves,
    count(is_subtotal) AS n_subtotals
FROM coded LEFT JOIN subtotals USING (reg_ans, trimestre, landed_at, code)
WHERE is_claim GROUP BY ALL
"""


def quarter_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly claim expenses and carry-forward gaps from year-to-date balances."""
    return filings.quarter_movements(inputs.claims(spark, data_dir))


QUARTER_MOVEMENTS_SQL = f"""
WITH {CLAIMS_CTE},
balances AS (
    SELECT reg_ans, trimestre, {sql_quarter("trimestre")} AS quarter,
        sum(opening) AS opening, sum(valor_despesa) AS closing
    FROM claims WHERE reg_ans <> '' GROUP BY reg_ans, trimestre)
SELECT b.reg_ans, b.trimestre, b.opening::DOUBLE AS opening, b.closing::DOUBLE AS closing,
    (b.closing - b.opening)::DOUBLE AS movement, (b.opening - p.closing)::DOUBLE AS carry_gap
FROM balances b LEFT JOIN balances p
    ON p.reg_ans = b.reg_ans AND p.quarter = b.quarter - 1 AND p.trimestre NOT LIKE '4%'
WHERE b.quarter IS NOT NULL
"""


def loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and combined ratios per company and quarter, plus the market loss ratio."""
    return accounts.loss_ratios(inputs.read_ledger(spark, data_dir))


_FILED_CTE = f"""{LEDGER_CTE}, filed AS (
    SELECT * FROM ledger WHERE reg_ans <> '' AND {sql_quarter("trimestre")} IS NOT NULL)"""

LOSS_RATIOS_SQL = f"""
WITH {_FILED_CTE},
latest AS (
    SELECT reg_ans, trimestre, {sql_strip("cd_conta_contabil")} AS code, valor_despesa FROM filed
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY reg_ans, trimestre)),
leaves AS (
    SELECT *, if(EXISTS (
        FROM latest b WHERE (b.reg_ans, b.trimestre) = (a.reg_ans, a.trimestre)
            AND b.code <> a.code AND starts_with(b.code, a.code)), 0, valor_despesa) AS counted
    FROM latest a),
sums AS (
    SELECT reg_ans, trimestre, sum(if(code LIKE '31%', counted, 0)) AS r,
        sum(if(code LIKE '41%', counted, 0)) AS c, sum(if(code LIKE '46%', counted, 0)) AS a
    FROM leaves GROUP BY ALL)
SELECT reg_ans, trimestre, r::DOUBLE AS revenue, c::DOUBLE AS claim_cost, a::DOUBLE AS admin_cost,
    if(r > 0, c / r, NULL) AS loss_ratio, if(r > 0, (c + a) / r, NULL) AS combined_ratio,
    sum(c) FILTER (r > 0) OVER market / sum(r) FILTER (r > 0) OVER market AS market_ratio
FROM sums WINDOW market AS (PARTITION BY trimestre)
"""


def quarter_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's market total as of past month ends, with its revisions."""
    return accounts.quarter_vintages(inputs.read_ledger(spark, data_dir))


QUARTER_VINTAGES_SQL = f"""
WITH {_FILED_CTE},
filings AS (
    SELECT reg_ans, trimestre, landed_at, sum(if(is_claim, valor_despesa, 0)) AS claimed
    FROM filed GROUP BY ALL),
months AS (SELECT DISTINCT trimestre, last_day(landed_at) AS as_of FROM filings),
in_force AS (
    SELECT trimestre, as_of, reg_ans, arg_max(claimed, landed_at) AS claimed, count(*) AS n_filings
    FROM months JOIN filings USING (trimestre) WHERE landed_at::DATE <= as_of GROUP BY ALL)
SELECT trimestre, as_of, count(*) AS n_companies, count(*) FILTER (n_filings > 1) AS n_refiled,
    sum(claimed)::DOUBLE AS total,
    (sum(claimed) - lag(sum(claimed)) OVER (quarter ORDER BY as_of))::DOUBLE AS revision,
    sum(claimed) / nullif(first_value(sum(claimed)) OVER (quarter ORDER BY as_of DESC), 0)
        AS share_of_final
FROM in_force GROUP BY trimestre, as_of WINDOW quarter AS (PARTITION BY trimestre)
"""
