"""Near-duplicate vector detection using random-hyperplane LSH and exact cosine similarity.

Two vectors are a candidate pair if they have the same signature in at least one hash table
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). A pair is counted in
the first table where it collides. Tasks return counts and a spanning forest, never the pairs.

Skewed buckets are split into tiles of bounded size. Vectors within half the threshold angle of a
bucket's pivot form a clique: by the triangle inequality they are all linked, so a very large group
of duplicates costs one cosine computation per member rather than one per pair.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from claimbook.llm.batches import find_equal_runs
from claimbook.llm.corpus import deduplicate_by_id
from claimbook.operators.components import connected_components
from claimbook.operators.joins import compute_group_totals, join_groups, lookup
from claimbook.storage import materialize

_MIN_PLANES = 8
_TARGET_BUCKET_SIZE = 128
_ROWS_PER_CALL = 1024
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    miss_rate: float = 1e-4,
    tile_side: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows, returning ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if they have the same label and dimension and their double-precision
    cosine similarity is at least ``threshold``. The number of hash tables is chosen so that a pair
    exactly at the threshold is missed with probability ``miss_rate`` at any input size; closer
    pairs are missed far less often. ``kept`` marks the minimum id of each connected component.

    Vectors that are null, zero, unlabelled, or contain a null or non-finite value have no links.
    Identical vectors are always linked. Rows with a null id are dropped, and duplicate ids resolve
    to the maximum vector. Other columns are ignored, and empty input returns an empty result.
    """
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding", "label")
    rows = deduplicate_by_id(rows, "vec_id", ("embedding", "label"))
    valid = _filter_valid_vectors(rows)
    space_counts = valid.groupBy("space").count()
    n_rows, max_count = (
        n or 1 for n in space_counts.agg(F.sum("count"), F.max("count")).first()
    )
    n_planes, n_tables = choose_lsh_params(max_count, threshold, miss_rate)
    signatures = _lsh_signatures(n_planes, n_tables, seed)
    hashed = materialize(valid.withColumn("signatures", signatures), "signatures")

    cliques = materialize(_find_cliques(hashed, threshold, tile_side), "cliques")
    members = hashed.join(cliques, "vec_id", "left")
    members = members.withColumn("clique", coalesce("clique", "vec_id"))
    tiles = _assign_tiles(members, tile_side, n_rows * n_tables)

    def verify_group(group: pa.Table) -> pa.Table:
        return _verify_tiles(group, threshold)

    verified_links = tiles.groupBy("call").applyInArrow(
        verify_group, "node bigint, parent bigint, n_links bigint"
    )
    clique_links = join_groups(
        cliques, compute_group_totals(cliques, ["clique"]), ["clique"]
    ).select("vec_id", "clique", col("n_rows") - 1)
    links = materialize(verified_links.union(clique_links), "vector-links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = degrees.join(connected_components(links), "node", "left")
    component_id = coalesce("parent", "vec_id")
    return rows.join(
        linked_nodes.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return ``(n_planes, n_tables)``, chosen to meet the target bucket size and recall."""
    n_planes = max(_MIN_PLANES, math.ceil(math.log2(n_vectors / _TARGET_BUCKET_SIZE)))
    p_collision = (1 - math.acos(threshold) / math.pi) ** n_planes
    return n_planes, (
        math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
        if p_collision < 1
        else 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and add ``space``, a blocking key built from dimension and label."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    space = concat_ws("/", size("embedding"), "label")
    return vectors.filter(is_valid).select("vec_id", space.alias("space"), "embedding")


def _lsh_signatures(n_planes: int, n_tables: int, seed: int) -> Column:
    @arrow_udf("array<bigint>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        signatures = np.zeros((len(embeddings), n_tables), np.int64)
        for dim in np.unique(dims):
            mask = dims == dim
            unit_vectors = _to_normalized_matrix(embeddings.filter(mask))
            rng = np.random.default_rng(seed)
            for table in range(n_tables):
                sign_bits = unit_vectors @ rng.standard_normal((dim, n_planes)) > 0
                signatures[mask, table] = sign_bits @ (1 << np.arange(n_planes))
        return pa.array(list(signatures), pa.list_(pa.int64()))

    return compute_signatures("embedding")


def _assign_buckets(hashed: DataFrame) -> DataFrame:
    exploded = hashed.select("*", posexplode("signatures").alias("table", "signature"))
    return exploded.withColumn("bucket", concat_ws("/", "table", "signature", "space"))


def _find_cliques(hashed: DataFrame, threshold: float, tile_side: int) -> DataFrame:
    """Return ``vec_id, clique`` for vectors within half the threshold angle of a bucket's pivot.

    Only skewed buckets have a pivot. Every table picks pivots by the same id hash, so a group of
    near-duplicates usually shares one.
    """
    bucketed = _assign_buckets(hashed)
    pivot_id = min_by("vec_id", xxhash64("vec_id")).alias("clique")
    skewed = compute_group_totals(
        bucketed, ["bucket"], pivot_id, having=col("n_rows") > tile_side
    )
    pivots = hashed.select(
        col("vec_id").alias("clique"), col("embedding").alias("pivot")
    )
    pivots = materialize(skewed.join(pivots, "clique"), "pivots")

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        dims = pc.list_value_length(left).to_numpy()
        similarities = np.zeros(len(left))
        for start, end in find_equal_runs(dims):
            similarities[start:end] = np.vecdot(
                _to_normalized_matrix(left[start:end]),
                _to_normalized_matrix(right[start:end]),
            )
        return pa.array(similarities)

    clique_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    members = join_groups(bucketed, pivots, ["bucket"]).filter(
        cosine_similarity("embedding", "pivot") >= clique_threshold
    )
    return members.groupBy("vec_id").agg(
        min_by("clique", xxhash64("clique")).alias("clique")
    )


def _assign_tiles(members: DataFrame, tile_side: int, n_bucketed: int) -> DataFrame:
    """Assign each vector to its buckets' tiles, and batch the tiles into UDF calls of similar size.

    A bucket's largest clique is its core. Vectors outside the core are split into chunks that are
    compared with every chunk; core chunks do not need to be compared with each other.
    """
    bucketed = _assign_buckets(members)
    clique_counts = bucketed.groupBy("bucket", "clique").count().groupBy("bucket")
    core_size = F.max("count")
    bucket_size = F.sum("count")
    bucket_stats = clique_counts.agg(
        bucket_size.alias("n_rows"),
        max_by("clique", "count").alias("core"),
        ceil(core_size / tile_side).alias("n_core_chunks"),
        ceil((bucket_size - core_size) / tile_side).alias("n_outer_chunks"),
    )
    joined = lookup(
        bucketed, bucket_stats.filter(col("n_rows") > tile_side), ["bucket"], "left"
    )
    n_outer = coalesce("n_outer_chunks", lit(1))
    n_core = coalesce("n_core_chunks", lit(0))
    in_core = col("clique") == col("core")
    salt = xxhash64("vec_id")
    chunk = when(in_core, n_outer + pmod(salt, n_core)).otherwise(pmod(salt, n_outer))
    n_tiles = when(in_core, n_outer).otherwise(n_outer + n_core)
    exploded = joined.withColumn("chunk", chunk).withColumn(
        "met", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
    )
    tile = concat_ws("/", least("chunk", "met"), greatest("chunk", "met"), "bucket")
    return exploded.select(
        pmod(xxhash64(tile), lit(math.ceil(n_bucketed / _ROWS_PER_CALL))).alias("call"),
        tile.alias("tile"),
        (col("chunk") <= col("met")).alias("is_row"),
        (col("chunk") >= col("met")).alias("is_column"),
        "table",
        "vec_id",
        "clique",
        "signatures",
        "embedding",
    )


def _verify_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's degree and the minimum id in its component, per tile."""
    rows = rows.sort_by(
        [("tile", "ascending"), ("vec_id", "ascending")]
    ).combine_chunks()
    tile_indices = rows["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for start, end in find_equal_runs(tile_indices):
        if end - start > 1:
            (tile,) = rows.slice(start, end - start).to_batches()
            left, right = _find_new_edges(tile, threshold)
            if len(left):
                ids = tile["vec_id"].to_numpy()
                n_links = np.bincount(np.concatenate([left, right]), minlength=len(ids))
                parents = ids[_label_components(len(ids), left, right)]
                results.append(np.stack([ids, parents, n_links])[:, n_links > 0])
    return pa.table(
        list(np.concatenate(results, axis=1)), ["node", "parent", "n_links"]
    )


def _find_new_edges(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's similar pairs, excluding those counted by a clique or an earlier table."""
    unit_vectors = _to_normalized_matrix(tile["embedding"])
    is_row, is_column = (np.asarray(tile[name]) for name in ("is_row", "is_column"))
    left, right = np.nonzero(
        unit_vectors[is_row] @ unit_vectors[is_column].T >= threshold
    )
    left = np.flatnonzero(is_row)[left]
    right = np.flatnonzero(is_column)[right]
    cliques = tile["clique"].to_numpy()
    is_new = (cliques[left] != cliques[right]) & ((left < right) | ~is_row[right])
    if is_new.any():
        signatures = tile["signatures"].flatten().to_numpy().reshape(len(tile), -1)
        for prev_signatures in signatures.T[: tile["table"][0].as_py()]:
            is_new &= prev_signatures[left] != prev_signatures[right]
    return left[is_new], right[is_new]


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
