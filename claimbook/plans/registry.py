"""Queries that clean, validate, compare and group the companies in ``registry_rows``."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.jobs.registry import get_latest_companies
from claimbook.operators import groups, names, registry
from claimbook.plans import inputs
from claimbook.plans.inputs import (
    CLAIMS_CTE,
    COMPANIES_CTE,
    sql_strip,
    sql_tax_status,
    sql_normalize_description,
)
from claimbook.sources.registry_files import read_registry_blocks
from claimbook.sources.tables import read_table


def dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize keys and tax IDs, then deduplicate by keeping the last row per company."""
    return registry.dedupe_registry(read_table(spark, data_dir, "registry_rows"))


DEDUPE_REGISTRY_SQL = f"WITH {COMPANIES_CTE} SELECT * FROM companies"


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's normalized tax ID and check digit validation status."""
    validated = registry.validate_tax_ids(read_table(spark, data_dir, "registry_rows"))
    return validated.select("line_no", "cnpj", "cnpj_status")


VALIDATE_TAX_IDS_SQL = f"""
WITH {COMPANIES_CTE} SELECT line_no, cnpj, {sql_tax_status("cnpj")} AS cnpj_status FROM registry
"""


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, shared tax IDs and company names that collide in the summary."""
    return registry.registry_conflicts(read_table(spark, data_dir, "registry_rows"))


REGISTRY_CONFLICTS_SQL = f"""
WITH {COMPANIES_CTE}
SELECT * FROM (
    SELECT reg_ans,
        if(count(DISTINCT [cnpj, razao_social, uf, modalidade]) = 1, 'repeated_key',
            'conflicting_key') AS problem,
        count(*) AS n_involved
    FROM registry WHERE reg_ans IS NOT NULL GROUP BY reg_ans
    UNION ALL
    SELECT reg_ans, 'shared_tax_id', count(*) OVER (PARTITION BY cnpj)
    FROM companies WHERE regexp_full_match(cnpj, '[0-9]{{14}}')
    UNION ALL
    SELECT reg_ans, 'shared_name', count(*) OVER (PARTITION BY razao_social, uf)
    FROM companies WHERE razao_social IS NOT NULL AND uf IS NOT NULL)
WHERE n_involved > 1
"""


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies added, removed or changed in the newer ``registry_files`` snapshot."""
    latest_companies = get_latest_companies(
        read_registry_blocks(read_table(spark, data_dir, "registry_files"))
    )
    return registry.find_registry_changes(
        inputs.companies(spark, data_dir), latest_companies
    )


def repair_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrectly decoded company names (mojibake) in the consolidated claims."""
    return names.repair_company_names(inputs.read_staged(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies with near-duplicate legal names."""
    return names.find_similar_company_names(inputs.companies(spark, data_dir))


SIMILAR_COMPANY_NAMES_SQL = f"""
WITH {COMPANIES_CTE},
names AS (SELECT reg_ans, {sql_normalize_description("razao_social")} AS name FROM companies WHERE reg_ans <> ''),
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY reg_ans) AS size
    FROM (SELECT DISTINCT reg_ans, substr(name, start, 3) AS trigram
        FROM (SELECT *, unnest(range(1, length(name) - 1)) AS start FROM names)))
SELECT a.reg_ans AS reg_ans_a, b.reg_ans AS reg_ans_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.reg_ans < b.reg_ans
GROUP BY a.reg_ans, b.reg_ans, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies linked by tax ID root or legal name and sum each group's claim expenses."""
    return groups.build_company_groups(
        inputs.companies(spark, data_dir), inputs.claims(spark, data_dir)
    )


COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE {CLAIMS_CTE}, {COMPANIES_CTE},
traits AS (
    SELECT reg_ans, unnest([
        'tax root ' || CASE WHEN {sql_tax_status("cnpj")} = 'valid' THEN left(cnpj, 8) END,
        'name ' || nullif(upper({sql_strip("razao_social")}), '')]) AS trait
    FROM companies WHERE reg_ans <> ''),
ties AS (SELECT a.reg_ans AS one, b.reg_ans AS other FROM traits a JOIN traits b USING (trait)),
reach(reg_ans, reached) AS (
    SELECT reg_ans, reg_ans FROM traits
    UNION SELECT reg_ans, other FROM reach JOIN ties ON reached = one),
members AS (SELECT reg_ans, min(reached) AS group_key FROM reach GROUP BY ALL)
SELECT reg_ans, group_key, count(*) OVER (PARTITION BY group_key) AS group_size,
    coalesce(sum(total) OVER (PARTITION BY group_key), 0)::DOUBLE AS group_total
FROM members
LEFT JOIN (SELECT reg_ans, sum(valor_despesa) AS total FROM claims GROUP BY ALL) USING (reg_ans)
"""
