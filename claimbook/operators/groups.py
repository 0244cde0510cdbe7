"""Group companies linked by tax ID root or legal name, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    substring,
    upper,
    when,
)

from claimbook.functions.identifiers import VALID, tax_id_status
from claimbook.functions.money import sum_or_zero
from claimbook.functions.text import strip
from claimbook.operators.components import connected_components
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import drop_missing_keys
from claimbook.storage import checkpoint

_TAX_ROOT_DIGITS = 8


def build_company_groups(companies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the minimum key, size and claim total of each company's group.

    An unlinked company forms a singleton group.
    """
    companies = checkpoint(
        drop_missing_keys(companies).select("reg_ans", "cnpj", "razao_social")
    )
    roots = connected_components(build_company_edges(companies)).withColumnRenamed(
        "node", "reg_ans"
    )
    claim_totals = claims.groupBy("reg_ans").agg(F.sum("valor_despesa").alias("total"))
    members = checkpoint(
        companies.join(roots, "reg_ans", "left")
        .join(claim_totals, "reg_ans", "left")
        .select("reg_ans", coalesce("parent", "reg_ans").alias("group_key"), "total")
    )
    groups = members.groupBy("group_key").agg(
        count("*").alias("group_size"),
        sum_or_zero("total").cast("double").alias("group_total"),
    )
    joined = lookup(members, groups, ["group_key"])
    return joined.select("reg_ans", "group_key", "group_size", "group_total")


def build_company_edges(companies: DataFrame) -> DataFrame:
    """Link each company to the minimum key sharing its valid tax ID root, and likewise its name.

    This yields the same components as linking every pair, with one edge per company and match key.
    """
    tax_id = col("cnpj")
    name = upper(strip(col("razao_social")))
    tax_root = when(
        tax_id_status(tax_id) == VALID, substring(tax_id, 1, _TAX_ROOT_DIGITS)
    )
    match_keys = companies.select(
        col("reg_ans").alias("node"),
        posexplode(array(tax_root, name)).alias("kind", "trait"),
    ).filter(col("trait") != "")
    shared_keys = (
        match_keys.groupBy("kind", "trait")
        .agg(F.min("node").alias("parent"), count("*").alias("n_companies"))
        .filter(col("n_companies") > 1)
    )
    return lookup(match_keys, shared_keys, ["kind", "trait"]).select("node", "parent")
