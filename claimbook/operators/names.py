"""Fuzzy matching and mojibake repair for company names.

The similarity join is exact and avoids an all-pairs comparison. Each name's trigrams are sorted by
ascending frequency. Two similar names share most of their trigrams, so the first shared trigram
falls within a short prefix of both lists (prefix filtering; Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Names are compared only within the buckets of those
prefix trigrams. The same holds for each subsequent shared trigram, so an oversized bucket can be
split on them without losing a pair.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from claimbook.functions.text import repair_mojibake, trigrams, wording
from claimbook.operators.joins import LookupTable, lookup, salted_join
from claimbook.operators.ledger import drop_missing_keys
from claimbook.session import get_task_count
from claimbook.storage import checkpoint

# A bucket that is still oversized after this many shared trigrams is salted across several tasks.
_MAX_BUCKET_DEPTH = 4
_COMPANIES_PER_TILE = 250


def repair_company_names(consolidated: DataFrame) -> DataFrame:
    """Repair each distinct name corrupted by decoding UTF-8 as Latin-1 one or more times."""
    return (
        consolidated.dropna(subset="razao_social")
        .groupBy("razao_social")
        .agg(count("*").alias("n_rows"))
        .withColumn("repair", repair_mojibake(col("razao_social")))
        .select("razao_social", "repair.*", "n_rows")
    )


def find_similar_company_names(
    companies: DataFrame, threshold: float = 0.8, bucket_size: int = 100
) -> DataFrame:
    """Return all company pairs whose names have a trigram Jaccard similarity >= ``threshold``.

    Case and whitespace are normalized. Identical names are deduplicated before comparison and
    expanded to company pairs in a final tiled join. ``bucket_size`` affects performance only.
    """
    normalized = drop_missing_keys(companies).select(
        "reg_ans", wording(col("razao_social")).alias("name")
    )
    normalized = checkpoint(normalized.filter(length("name") >= 3))
    n_tiles = ceil(count("*") / _COMPANIES_PER_TILE).alias("n_tiles")
    names = LookupTable(
        normalized.groupBy("name").agg(F.min("reg_ans").alias("id"), n_tiles), ["name"]
    )
    profiles = checkpoint(_build_trigram_profiles(names.rows))

    exact_threshold = Fraction(str(threshold))
    candidates = _generate_candidate_pairs(
        _assign_buckets(profiles, exact_threshold, bucket_size), exact_threshold
    )
    self_pairs = names.rows.select(col("id").alias("id_a"), col("id").alias("id_b"))
    similar_pairs = _filter_by_similarity(
        candidates.unionByName(self_pairs), profiles, exact_threshold
    )

    tile = pmod(xxhash64("reg_ans"), col("n_tiles")).alias("tile")
    return _expand_to_company_pairs(
        similar_pairs, bearers=names.attach_to(normalized).select("id", tile, "reg_ans")
    )


def _build_trigram_profiles(names: DataFrame) -> DataFrame:
    """Build each name's ``trigrams`` array, sorted in one global order by ascending frequency."""
    repartitioned = names.repartition(get_task_count(names.sparkSession), "id")
    exploded = repartitioned.select(
        "id", "n_tiles", explode(trigrams(col("name"))).alias("trigram")
    )
    with_counts = lookup(exploded, exploded.groupBy("trigram").count(), ["trigram"])
    sorted_trigrams = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    return with_counts.groupBy("id", "n_tiles").agg(sorted_trigrams.alias("trigrams"))


def _assign_buckets(
    profiles: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Assign names to buckets so that any two similar names share at least one bucket.

    A bucket is keyed by the first ``depth`` trigrams that its names share; ``position`` is the
    1-based index of the last of them in the name's trigram array.
    """
    size, position = col("size"), col("position")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    initial_columns = {"size": F.size("trigrams"), "position": lit(0), "bucket": lit(0)}
    entries_to_split = profiles.drop("n_tiles").withColumns(initial_columns)
    assignments = []
    for depth in range(1, _MAX_BUCKET_DEPTH + 1):
        prefix_length = least(size - min_overlap + depth, size).cast("int")
        entries = (
            entries_to_split.filter(position < size)
            .withColumn("position", explode(sequence(position + 1, prefix_length)))
            .withColumn("bucket", xxhash64("bucket", element_at("trigrams", position)))
            .withColumn("depth", lit(depth))
        )
        tile_counts = entries.groupBy("bucket").agg(
            ceil(count("*") / bucket_size).alias("n_tiles")
        )
        oversized_buckets = LookupTable(
            tile_counts.filter(col("n_tiles") > 1), ["bucket"]
        )
        # A very short name may have no more trigrams to share, so also keep it at this depth.
        keep_at_depth = col("n_tiles").isNull() | (min_overlap <= depth)
        bucketed = oversized_buckets.attach_to(entries.drop("trigrams"), "left")
        assignments.append(
            bucketed if depth == _MAX_BUCKET_DEPTH else bucketed.filter(keep_at_depth)
        )
        if oversized_buckets.n_rows == 0:
            break
        entries_to_split = oversized_buckets.attach_to(entries, "left_semi")
    return reduce(DataFrame.unionByName, assignments).fillna({"n_tiles": 1})


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each bucket, keeping pairs whose maximum possible overlap meets the threshold."""
    n_tiles = col("n_tiles")
    entry_columns = ["id", "size", (col("size") - col("position")).alias("n_left")]
    salted = entries.select(
        "bucket", pmod(xxhash64("id"), n_tiles).alias("tile"), *entry_columns
    )
    replicated = entries.select(
        "bucket", _explode_tile_ids(n_tiles).alias("tile"), "depth", *entry_columns
    )
    max_overlap = col("depth_b") + least("n_left_a", "n_left_b")
    join_conditions = [
        col("bucket_a") == col("bucket_b"),
        col("tile_a") == col("tile_b"),
        col("id_a") < col("id_b"),
        _meets_jaccard_threshold(threshold, max_overlap, col("size_a") + col("size_b")),
    ]
    pairs = _suffix_columns(salted, "a").join(
        _suffix_columns(replicated, "b"), join_conditions
    )
    return pairs.select("id_a", "id_b").distinct()


def _filter_by_similarity(
    pairs: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = F.size(array_intersect("trigrams_a", "trigrams_b"))
    size_sum = F.size("trigrams_a") + F.size("trigrams_b")
    enriched_pairs = checkpoint(pairs)
    for side in "ab":
        enriched_pairs = salted_join(
            enriched_pairs, _suffix_columns(profiles, side), [f"id_{side}"], "inner"
        )
    return (
        enriched_pairs.filter(_meets_jaccard_threshold(threshold, overlap, size_sum))
        .withColumn("similarity", overlap / (size_sum - overlap))
        .drop("trigrams_a", "trigrams_b")
    )


def _expand_to_company_pairs(name_pairs: DataFrame, bearers: DataFrame) -> DataFrame:
    """Expand name pairs to company pairs by joining each side on name ID and tile."""
    pairs = name_pairs
    for side in "ab":
        join_keys = [f"id_{side}", f"tile_{side}"]
        tiled = pairs.withColumn(
            f"tile_{side}", _explode_tile_ids(col(f"n_tiles_{side}"))
        )
        # The join fans out, so Spark must not coalesce its small input partitions.
        repartitioned = tiled.repartition(
            get_task_count(pairs.sparkSession), *join_keys
        )
        pairs = repartitioned.join(_suffix_columns(bearers, side), join_keys)
    key_a = col("reg_ans_a")
    key_b = col("reg_ans_b")
    return pairs.filter((col("id_a") != col("id_b")) | (key_a < key_b)).select(
        least(key_a, key_b).alias("reg_ans_a"),
        greatest(key_a, key_b).alias("reg_ans_b"),
        "similarity",
    )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size_sum: Column
) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _explode_tile_ids(n_tiles: Column) -> Column:
    return explode(sequence(lit(0), n_tiles - 1))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))
