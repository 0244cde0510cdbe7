"""Explicit schemas. Schema inference is avoided so identifiers keep their leading zeros."""

MONEY_TYPE = "decimal(24,6)"

COMPANY_ATTRIBUTES = ("cnpj", "razao_social", "uf", "modalidade")
COMPANY_COLUMNS = ("reg_ans", *COMPANY_ATTRIBUTES)
FACT_COLUMNS = ("reg_ans", "trimestre", "ano", "valor_despesa", "descricao")
CONSOLIDATED_COLUMNS = (
    *COMPANY_COLUMNS,
    "trimestre",
    "ano",
    "valor_despesa",
    "descricao",
)

# Placeholders for an unknown tax ID, name or quarter (N/A) and state or company type (ND).
NOT_AVAILABLE = "N/A"
NOT_DETERMINED = "ND"

COMPANIES_SCHEMA = (
    "reg_ans string, cnpj string, razao_social string, uf string, modalidade string"
)
FACTS_SCHEMA = f"reg_ans string, trimestre string, ano int, valor_despesa {MONEY_TYPE}, descricao string"
CONSOLIDATED_SCHEMA = f"{COMPANIES_SCHEMA}, trimestre string, ano int, valor_despesa {MONEY_TYPE}, descricao string"
SUMMARY_SCHEMA = (
    "razao_social string, uf string, total_despesas double, media_trimestral double, "
    "desvio_padrao double, qtd_lancamentos bigint"
)

INPUT_SCHEMAS = {
    "ledger_rows": (
        "row_id bigint, folder string, landed_at timestamp_ntz, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    ),
    "claim_labels": "row_id bigint, is_claim boolean",
    "registry_rows": f"line_no bigint, {COMPANIES_SCHEMA}",
    "registry_files": "path string, content binary",
    "raw_archives": "path string, landed_at timestamp_ntz, content binary",
    "staged_claims": f"line_no bigint, {CONSOLIDATED_SCHEMA}",
    "listing_pages": "url string, html string",
    "landed_files": "root_url string, target string, n_bytes bigint, landed_at timestamp_ntz",
}
