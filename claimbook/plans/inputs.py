"""Cleaned inputs shared across queries, each with its SQL equivalent.

The ``*_CTE`` constants are common table expressions used by the queries' reference SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.identifiers import FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS
from claimbook.functions.text import NULL_MARKERS
from claimbook.operators.ledger import clean_ledger, extract_claims, markers_to_null
from claimbook.operators.registry import dedupe_registry
from claimbook.operators.reports import quarter_totals
from claimbook.operators.star import build_expense_fact
from claimbook.operators.trends import compute_calendar_totals
from claimbook.schemas import COMPANY_COLUMNS
from claimbook.session import get_task_count
from claimbook.sources.files import write_files
from claimbook.sources.tables import read_table
from claimbook.storage import generate_work_path

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def sql_value(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {NULL_MARKERS} THEN {expr} END"


def sql_values(*columns: str) -> str:
    return ", ".join(f"{sql_value(column)} AS {column}" for column in columns)


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def sql_normalize_description(expr: str) -> str:
    return f"regexp_replace(upper({sql_strip(expr)}), '{_SPACE}+', ' ', 'g')"


def sql_is_claim(expr: str) -> str:
    return f"coalesce(regexp_matches(upper({expr}), 'EVENTO|SINISTRO'), false)"


def sql_amount(expr: str) -> str:
    trimmed = sql_strip(expr)
    number = f"""CASE WHEN regexp_full_match({trimmed}, '[0-9.-]*') THEN {trimmed}
        ELSE replace(replace({trimmed}, '.', ''), ',', '.') END"""
    return f"""CASE WHEN regexp_full_match({number}, '{_NUMBER}')
        THEN TRY_CAST({number} AS DECIMAL(24, 6)) END"""


def sql_quarter(label: str) -> str:
    return f"""CASE WHEN regexp_full_match({label}, '[1-4]T[0-9]{{4}}')
        THEN 4 * TRY_CAST(right({label}, 4) AS INT) + TRY_CAST(left({label}, 1) AS INT) - 1 END"""


def sql_tax_status(tax_id: str) -> str:
    digits = f"regexp_replace({tax_id}, '[^0-9]', '', 'g')"

    def check_digit_matches(weights: tuple[int, ...]) -> str:
        terms = (
            f"{w} * TRY_CAST({digits}[{i}] AS INT)" for i, w in enumerate(weights, 1)
        )
        expected = f"substr('00987654321', 1 + ({' + '.join(terms)}) % 11, 1)"
        return f"substr({digits}, {len(weights) + 1}, 1) = {expected}"

    return f"""CASE WHEN {tax_id} IS NULL THEN 'missing'
        WHEN length({digits}) <> 14 THEN 'bad_format'
        WHEN {digits} = repeat(left({digits}, 1), 14) THEN 'repeated'
        WHEN {check_digit_matches(FIRST_CHECK_WEIGHTS)} AND {check_digit_matches(SECOND_CHECK_WEIGHTS)} THEN 'valid'
        ELSE 'bad_check_digit' END"""


def sql_growth(start: str, end: str) -> str:
    base = f"({start} * 1000000)::HUGEINT"
    change = f"(({end} - {start}) * 1000000)::HUGEINT"
    return f"(sign({change}) * ((abs({change}) * 20000 + {base}) // nullif(2 * {base}, 0))) / 100"


def sql_mean_cents(total: str, count: str) -> str:
    """Return a SQL expression for the mean in integer cents, rounded half-even."""
    amount = f"abs({total} * 1000000)::HUGEINT"
    divisor = f"(nullif({count}, 0) * 10000)"
    rounds_up = f"2 * ({amount} % {divisor}) + ({amount} // {divisor}) % 2 > {divisor}"
    return f"(sign({total}) * ({amount} // {divisor} + ({rounds_up})::INT))"


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all ledger rows."""
    return clean_ledger(read_table(spark, data_dir, "ledger_rows"))


LEDGER_CTE = f"""ledger AS (
    SELECT row_id, folder, landed_at,
        ltrim({sql_strip(sql_value("r.reg_ans"))}, '0') AS reg_ans,
        coalesce(string_split(folder, '_')[2], 'N/A') AS trimestre,
        TRY_CAST(regexp_extract(folder, '^([0-9]{{1,9}})(_|$)', 1) AS INT) AS ano,
        {sql_value("r.cd_conta_contabil")} AS cd_conta_contabil,
        {sql_strip(sql_value("r.descricao"))} AS descricao,
        {sql_is_claim("r.descricao")} AS is_claim,
        {sql_value("vl_saldo_final")} AS amount_text,
        {sql_amount("vl_saldo_final")} AS amount,
        coalesce(amount, 0) AS valor_despesa,
        coalesce({sql_amount("vl_saldo_inicial")}, 0) AS opening
    FROM ledger_rows r)"""


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ledger's claim rows."""
    return extract_claims(read_table(spark, data_dir, "ledger_rows"))


CLAIMS_CTE = f"{LEDGER_CTE}, claims AS (SELECT * FROM ledger WHERE is_claim)"


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger's claims as warehouse fact rows."""
    return build_expense_fact(claims(spark, data_dir))


FACTS_CTE = f"""{CLAIMS_CTE},
    facts AS (SELECT * REPLACE ({sql_values("reg_ans", "trimestre")}) FROM claims)"""


def read_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger's claims by company and quarter label."""
    return quarter_totals(read_facts(spark, data_dir))


FACT_TOTALS_CTE = f"""{FACTS_CTE}, totals AS (
    SELECT reg_ans, trimestre, sum(valor_despesa) AS total, count(*) AS n_rows
    FROM facts GROUP BY ALL)"""


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and deduplicate the registry, keeping the last row per key."""
    return dedupe_registry(read_table(spark, data_dir, "registry_rows"))


COMPANIES_CTE = f"""registry AS (
    SELECT * REPLACE (
        ltrim({sql_strip("reg_ans")}, '0') AS reg_ans,
        coalesce(nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), ''), {sql_strip("cnpj")}) AS cnpj)
    FROM (SELECT {sql_values(*COMPANY_COLUMNS)}, line_no FROM registry_rows)),
companies AS (
    SELECT *, count(*) OVER (PARTITION BY reg_ans) AS n_lines
    FROM registry WHERE reg_ans IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY reg_ans))"""


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated claims of earlier years, replacing null markers with null."""
    return markers_to_null(read_table(spark, data_dir, "staged_claims"))


STAGED_CTE = f"""staged AS (
    SELECT * REPLACE ({sql_values(*COMPANY_COLUMNS, "trimestre", "descricao")})
    FROM staged_claims)"""


def read_staged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the consolidated claims by company and calendar quarter."""
    return compute_calendar_totals(read_staged(spark, data_dir))


STAGED_TOTALS_CTE = f"""{STAGED_CTE}, totals AS (
    SELECT reg_ans, trimestre, quarter, sum(valor_despesa) AS total
    FROM (SELECT *, {sql_quarter("trimestre")} AS quarter FROM staged)
    WHERE reg_ans IS NOT NULL AND quarter IS NOT NULL AND valor_despesa IS NOT NULL
    GROUP BY ALL)"""


def restore_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table's files to a work directory in their original layout and return its path."""
    files = read_table(spark, data_dir, table)
    if len(files.inputFiles()) < get_task_count(spark):
        files = files.repartition(get_task_count(spark), "path")
    return write_files(files, generate_work_path(spark, table))
