"""Company registry cleaning, deduplication, conflict detection and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    max_by,
    struct,
    to_json,
    when,
)

from claimbook.functions.identifiers import clean_tax_id, tax_id_status
from claimbook.functions.text import null_if_marker
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import markers_to_null, normalize_keys
from claimbook.schemas import COMPANY_ATTRIBUTES
from claimbook.storage import checkpoint


def clean_tax_ids(df: DataFrame, column: str = "cnpj") -> DataFrame:
    """Remove non-digits from tax IDs. Values with no digits, e.g. ``ISENTO``, are only trimmed."""
    return df.withColumn(column, clean_tax_id(col(column)))


def validate_tax_ids(df: DataFrame, column: str = "cnpj") -> DataFrame:
    """Clean tax IDs and add ``cnpj_status``, the result of format and check digit validation."""
    cleaned = clean_tax_ids(df.withColumn(column, null_if_marker(col(column))), column)
    return cleaned.withColumn("cnpj_status", tax_id_status(col(column)))


def clean_registry(raw_registry: DataFrame) -> DataFrame:
    """Normalize the keys and tax IDs of raw registry rows, and drop rows without a key."""
    return clean_tax_ids(
        normalize_keys(markers_to_null(raw_registry).dropna(subset="reg_ans"))
    )


def dedupe_registry(
    raw_registry: DataFrame, order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Deduplicate the raw registry, keeping all attributes of each key's last row in ``order``.

    ``n_lines`` is the key's input row count. This is a plain aggregation, so it supports streaming.
    """
    last_row = max_by(struct(*COMPANY_ATTRIBUTES, *order), struct(*order))
    return (
        clean_registry(raw_registry)
        .groupBy("reg_ans")
        .agg(last_row.alias("last"), count("*").alias("n_lines"))
        .select("reg_ans", "last.*", "n_lines")
    )


def registry_conflicts(raw_registry: DataFrame) -> DataFrame:
    """Return company identity conflicts as ``reg_ans, problem, n_involved``.

    A key may have multiple identical rows (``repeated_key``) or differing rows
    (``conflicting_key``). Companies may share a 14-digit tax ID (``shared_tax_id``), or a name and
    a state, which merges them in the summary (``shared_name``).
    """
    attributes = struct(*COMPANY_ATTRIBUTES)
    all_equal = F.min(attributes) == F.max(attributes)
    companies = checkpoint(
        clean_registry(raw_registry)
        .groupBy("reg_ans")
        .agg(
            max_by(attributes, "line_no").alias("last"),
            when(all_equal, "repeated_key")
            .otherwise("conflicting_key")
            .alias("problem"),
            count("*").alias("n_involved"),
        )
    )
    tax_id, name, state = (
        col("last")[column] for column in ("cnpj", "razao_social", "uf")
    )
    identifier_columns = [
        when(tax_id.rlike(r"^[0-9]{14}\z"), array(tax_id)).alias("shared_tax_id"),
        when(name.isNotNull() & state.isNotNull(), array(name, state)).alias(
            "shared_name"
        ),
    ]
    identifiers = companies.select("reg_ans", *identifier_columns).unpivot(
        "reg_ans", None, "problem", "trait"
    )
    identifiers = identifiers.dropna().withColumn("trait", to_json("trait"))
    counts = identifiers.groupBy("problem", "trait").agg(count("*").alias("n_involved"))
    is_duplicated = col("n_involved") > 1
    shared_identifiers = lookup(
        identifiers, counts.filter(is_duplicated), ["problem", "trait"]
    )
    return (
        companies.filter(is_duplicated)
        .drop("last")
        .unionByName(shared_identifiers.drop("trait"))
    )


def find_registry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two company snapshots and return the keys that were added, removed or changed."""
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = (
        when(~before[c].eqNullSafe(after[c]), c) for c in COMPANY_ATTRIBUTES
    )
    return (
        _join_before_after(old, new)
        .filter(~before.eqNullSafe(after))
        .select(
            "reg_ans",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            before["razao_social"].alias("old_name"),
            after["razao_social"].alias("new_name"),
        )
    )


def merge_companies(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing``, replacing matched rows in full. No rows are deleted.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged``, or ``retained`` if not in the batch.
    """
    before, after = col("before"), col("after")
    outcome = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "retained")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    merged = _join_before_after(existing, batch).withColumn(
        "current", coalesce(after, before)
    )
    return merged.select("reg_ans", "current.*", outcome.alias("outcome"))


def _join_before_after(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join each key's attributes as ``before`` and ``after`` structs, null if absent."""
    attributes = struct(*COMPANY_ATTRIBUTES)
    before = old.select("reg_ans", attributes.alias("before"))
    return before.join(
        new.select("reg_ans", attributes.alias("after")), "reg_ans", "full"
    )
