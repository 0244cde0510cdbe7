"""Map company-specific claim descriptions to standard market-wide expense categories.

A description is a sequence of clauses, such as "expense type - service - plan", often with typos,
abbreviations and notes. The standard terms are learned from the data: they are the clauses used by
a minimum share of the market. There is no hardcoded vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from claimbook.functions.text import (
    to_unaccented_upper,
    repair_mojibake,
    trigrams,
    wording,
)
from claimbook.operators.joins import lookup
from claimbook.storage import checkpoint

_CLAUSE_BREAK = r'[-–—;:"()\[\]\n]'


def harmonize_descriptions(
    consolidated: DataFrame, min_share: float = 0.01, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per distinct description, with its row count, total and standardized form.

    A clause is a standard term if it appears in at least ``min_share`` of all uses, where a use is
    a distinct (company, description) pair. A term's level is its most common clause position.
    For each level, a description gets the term that covers the most text among those matching any
    of its clauses with at least ``min_similarity``. ``category`` is the first-level term, with its
    ``similarity``, and ``harmonized`` concatenates all levels. They are null if no term matches.
    """
    descriptions = checkpoint(
        consolidated.dropna(subset="descricao")
        .groupBy("descricao")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("reg_ans").alias("n_companies"),
            F.sum("valor_despesa").cast("double").alias("total"),
        )
    )
    exploded_clauses = posexplode(_split_clauses(col("descricao"))).alias(
        "level", "clause"
    )
    clauses = checkpoint(
        descriptions.select("descricao", "n_companies", exploded_clauses)
    )
    terms = _select_standard_terms(
        clauses, min_uses=descriptions.agg(F.sum("n_companies")).scalar() * min_share
    )
    matches = _find_best_matches(
        clauses.select("clause").distinct(), terms, min_similarity
    )
    first_level_match = F.max(when(col("level") == 0, col("match")))
    ordered_terms = sort_array(collect_list(struct("level", "match.term")))["term"]
    standardized = (
        lookup(clauses.drop("level"), matches, ["clause"])
        .groupBy("descricao", "level")
        .agg(F.max("match").alias("match"))
        .groupBy("descricao")
        .agg(
            first_level_match["term"].alias("category"),
            first_level_match["similarity"].alias("similarity"),
            array_join(ordered_terms, " - ").alias("harmonized"),
        )
    )
    return standardized.join(descriptions, "descricao", "right")


def _split_clauses(description: Column) -> Column:
    """Repair mojibake and split the description into distinct, unaccented uppercase clauses."""
    normalized = to_unaccented_upper(repair_mojibake(description)["repaired"])
    return array_distinct(
        array_remove(transform(split(normalized, _CLAUSE_BREAK), wording), "")
    )


def _select_standard_terms(clauses: DataFrame, min_uses: Column) -> DataFrame:
    return (
        clauses.groupBy(col("clause").alias("term"), "level")
        .agg(F.sum("n_companies").alias("n_uses"))
        .groupBy("term")
        .agg(
            max_by("level", struct("n_uses", -col("level"))).alias("level"),
            F.sum("n_uses").alias("n_uses"),
        )
        .filter((col("n_uses") >= min_uses) & (col("n_uses") > 0))
    )


def _find_best_matches(
    clauses: DataFrame, terms: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the best fuzzy match per clause and level among terms sharing a trigram with the clause.

    Similarity is the greater of two scores: Levenshtein similarity, which tolerates typos, and the
    fraction of the term's trigrams found in the clause, which tolerates embedded notes.
    """
    clause = col("clause")
    term = col("term")
    similarity = col("similarity")
    clause_trigrams = clauses.withColumn(
        "trigram", explode(_get_padded_trigrams(clause))
    )
    term_trigrams = terms.withColumn("trigram", explode(_get_padded_trigrams(term)))
    edit_similarity = 1 - levenshtein(clause, term) / greatest(
        length(clause), length(term)
    )
    trigram_containment = col("n_shared") / size(_get_padded_trigrams(term))
    match = struct((col("n_shared") * similarity).alias("explained"), similarity, term)
    return (
        lookup(clause_trigrams, term_trigrams, ["trigram"])
        .groupBy(clause, term, "level")
        .agg(count("*").alias("n_shared"))
        .withColumn("similarity", greatest(edit_similarity, trigram_containment))
        .filter(similarity >= min_similarity)
        .groupBy(clause, "level")
        .agg(F.max(match).alias("match"))
    )


def _get_padded_trigrams(text: Column) -> Column:
    return trigrams(concat(lit(" "), text, lit(" ")))
