"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within Hamming distance ``radius`` collide under at least one mask.
"""

import itertools
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from claimbook.llm.batches import map_text
from claimbook.llm.corpus import select_unique_texts
from claimbook.operators.components import connected_components
from claimbook.operators.joins import compute_group_totals, join_groups
from claimbook.storage import materialize

_BITS = 64
_HASH_SEED = 42
_MAX_RADIUS = 4


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, labeling each component by its minimum id.

    Fingerprints are connected if their Hamming distance is at most ``radius``. The components are
    exact; ``max_bucket_size`` only selects between two strategies for finding edges.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated. Identical texts share a component. Rows with a null id are dropped, and duplicate
    ids resolve to the maximum text. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"The radius must be 0 to {_MAX_RADIUS} bits, not {radius}")
    fingerprint_col = map_text(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(
        select_unique_texts(docs).select(
            "doc_id", fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )
    nodes = compute_group_totals(
        fingerprints, ["fingerprint"], F.min("doc_id").alias("node")
    )
    edges = find_spanning_edges(
        nodes.select("node", "fingerprint"), radius, max_bucket_size
    )
    components = nodes.join(connected_components(edges), "node", "left")
    return join_groups(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", coalesce("parent", "node").alias("component_id")
    )


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A non-blank text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` masks such that any ``radius`` bits are cleared by one.

    Each bit position and each mask is assigned a binary vector of length ``radius + 1``. A mask
    clears the bits whose vectors are orthogonal to its own. A suitable mask always exists because
    ``radius`` vectors cannot span the whole space.
    """
    vectors = range(1, 2 << radius)
    return [
        _to_bitmask(
            bit
            for bit in range(_BITS)
            if (vectors[bit % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return edges giving a path between distinct ``node, fingerprint`` rows within ``radius``."""
    bucket_keys = array(
        *(col("fingerprint").bitwiseAND(mask) for mask in covering_masks(radius))
    )
    bucketed = fingerprints.select(
        "node", "fingerprint", posexplode(bucket_keys).alias("table", "bucket")
    )
    shared_buckets = compute_group_totals(
        bucketed, ["table", "bucket"], having=col("n_rows") > 1
    )
    members = materialize(
        join_groups(bucketed, shared_buckets, ["table", "bucket"]), "collisions"
    )
    is_oversized = col("n_rows") > max_bucket_size
    return _find_edges_within_buckets(
        members.filter(~is_oversized), radius
    ).unionByName(_find_edges_via_midpoints(members.filter(is_oversized), radius))


def _find_edges_within_buckets(members: DataFrame, radius: int) -> DataFrame:
    buckets = members.groupBy("table", "bucket").agg(
        collect_list(struct("node", "fingerprint")).alias("mates")
    )

    def is_earlier_neighbor(candidate: Column) -> Column:
        distance = bit_count(candidate["fingerprint"].bitwiseXOR(col("fingerprint")))
        return (candidate["node"] < col("node")) & (distance <= radius)

    return buckets.select("mates", inline("mates")).select(
        "node", explode(F.filter("mates", is_earlier_neighbor)["node"]).alias("parent")
    )


def _find_edges_via_midpoints(members: DataFrame, radius: int) -> DataFrame:
    """Connect the members of oversized buckets with work linear in the number of members.

    Two fingerprints are within ``radius`` if and only if some midpoint is within
    ``floor(radius / 2)`` of one and ``ceil(radius / 2)`` of the other. Every node that reaches a
    midpoint gets an edge to the minimum node within ``floor(radius / 2)`` of that midpoint.
    """
    flip_masks = [
        _to_bitmask(bits)
        for n_bits in range((radius + 1) // 2 + 1)
        for bits in itertools.combinations(range(_BITS), n_bits)
    ]
    probes = members.select("node", "fingerprint").distinct()
    probes = probes.withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    candidate_parent = when(bit_count("flip") <= radius // 2, col("node"))
    edges = probes.select(
        "node", F.min(candidate_parent).over(midpoint_window).alias("parent")
    )
    return edges.filter(col("node") != col("parent"))


def _to_bitmask(positions) -> int:
    return int.from_bytes(
        sum(1 << position for position in positions).to_bytes(8), signed=True
    )
