"""Company type classification based on the distribution of accounts in a company's filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    nullif,
    regexp_extract_all,
    right,
    struct,
    when,
)

from claimbook.functions.text import to_unaccented_upper
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import drop_missing_keys
from claimbook.schemas import NOT_DETERMINED
from claimbook.storage import checkpoint, materialize

# Sentinel term added for every company. Its share is the sum of the company's other term shares.
_ALL_TERMS = ""
_SMOOTHING = 0.1


def infer_company_type(
    ledger: DataFrame,
    companies: DataFrame,
    held_out_suffixes: tuple[str, ...] = ("0", "5"),
) -> DataFrame:
    """Return ``predicted_type`` and any ``known_type`` for each company in a cleaned ledger.

    Trains a naive Bayes model on the registered companies, holding out those whose key ends in one
    of ``held_out_suffixes``. Account codes and descriptions are the only features.
    """
    known_type = nullif("modalidade", lit(NOT_DETERMINED)).alias("known_type")
    is_known = col("known_type").isNotNull()
    shares = _compute_term_shares(ledger)
    company_keys = checkpoint(
        shares.filter(col("term") == _ALL_TERMS)
        .select("reg_ans")
        .join(companies.select("reg_ans", known_type), "reg_ans", "left")
        .withColumn(
            "held_out", is_known & right("reg_ans", lit(1)).isin(*held_out_suffixes)
        )
    )
    training = company_keys.filter(is_known & ~col("held_out"))
    labels = training.select("reg_ans", col("known_type").alias("type"))
    labelled = lookup(shares, labels, ["reg_ans"])
    # Round off floating-point noise from summation order so that ties break deterministically.
    cost = F.round(-F.sum(col("share") * col("weight") + col("prior")), 9)
    predictions = (
        lookup(shares, _compute_term_weights(labelled), ["term"])
        .groupBy("reg_ans", "type")
        .agg(cost.alias("cost"))
        .groupBy("reg_ans")
        .agg(min_by("type", struct("cost", "type")).alias("predicted_type"))
    )
    return company_keys.join(predictions, "reg_ans", "left")


def type_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the held-out accuracy of the model and of a majority-class baseline."""
    labelled = predictions.dropna(subset="known_type")
    class_counts = labelled.filter(~col("held_out")).groupBy("known_type").count()
    majority_class = class_counts.agg(
        max_by("known_type", struct("count", "known_type"))
    ).scalar()
    accuracies = (
        avg((col(column) == col("known_type")).cast("int")).alias(name)
        for name, column in (
            ("model_accuracy", "predicted_type"),
            ("guess_accuracy", "guess"),
        )
    )
    held_out = labelled.filter("held_out").withColumn("guess", majority_class)
    return held_out.agg(count("*").alias("n_held_out"), *accuracies)


def _compute_term_shares(ledger: DataFrame) -> DataFrame:
    """Materialise each term's ``share``: its count divided by the company's highest term count.

    Terms are account codes and description words. Normalising the counts prevents a large company
    from dominating its type.
    """
    accounts = (
        drop_missing_keys(ledger)
        .groupBy("reg_ans", "cd_conta_contabil", "descricao")
        .count()
    )
    words = regexp_extract_all(
        to_unaccented_upper(col("descricao")), lit(r"\p{L}{3,}"), 0
    )
    code = concat_ws(" ", lit("account"), "cd_conta_contabil")
    terms = array_append(coalesce(array_distinct(words), array()), code)
    grouped = accounts.withColumn("term", explode(terms)).groupBy("reg_ans", "term")
    counts = materialize(grouped.agg(F.sum("count").alias("n_rows")), "account-terms")
    company_stats = counts.groupBy("reg_ans").agg(
        F.max("n_rows").alias("most"), F.sum("n_rows").alias("n_rows")
    )
    counts_with_max = lookup(counts, company_stats.drop("n_rows"), ["reg_ans"])
    combined = counts_with_max.unionByName(
        company_stats.withColumn("term", lit(_ALL_TERMS))
    )
    share = (col("n_rows") / col("most")).alias("share")
    return materialize(combined.select("reg_ans", "term", share), "account-mix")


def _compute_term_weights(labelled: DataFrame) -> DataFrame:
    """Return ``term, type, weight, prior``, the components of a company's log-likelihoods.

    Weights are relative to a term unseen for that type, so unseen (term, type) pairs need no row.
    The :data:`_ALL_TERMS` row holds the unseen-term log-probability and the type's prior.
    """
    mass = col("mass") / _SMOOTHING
    is_total_row = col("term") == _ALL_TERMS
    term_stats = checkpoint(
        labelled.groupBy("term", "type").agg(
            F.sum("share").alias("mass"), count("*").alias("n")
        )
    )
    n_terms = term_stats.select("term").distinct().count()
    return term_stats.select(
        "term",
        "type",
        when(is_total_row, -log(mass + n_terms)).otherwise(log1p(mass)).alias("weight"),
        when(is_total_row, log("n")).otherwise(0.0).alias("prior"),
    )
