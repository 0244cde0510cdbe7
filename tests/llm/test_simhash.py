import itertools
import random
import re

import pytest
import xxhash

from claimbook.llm import queries, simhash
from claimbook.operators.components import connected_components
from tests.llm import corpora
from tests.support import assert_same_rows, make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return corpora.find_min_reachable_nodes(range(len(fingerprints)), edges)


def test_simhash_components_match_all_pairs_comparison(spark, sample_texts, tmp_path):
    words = corpora.make_unique_text(0, 900)
    near_duplicates = [
        " ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(0, 900, 30)
    ]
    texts = [*sample_texts, *near_duplicates, *corpora.EDGE_CASE_TEXTS]
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[components[doc_id]]
        for doc_id in components
    )
    assert_same_rows(
        queries.simhash_components(spark, corpora.write_documents(tmp_path, texts)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
            for doc_id in components
        ],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 1), (2, 6), (2, 1000), (3, 6)])
def test_oversized_buckets_preserve_connectivity(spark, radius, max_bucket):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(38, 64), rng.randint(1, 6)))
        for _ in range(120)
    )
    fingerprints = sorted({base_fingerprint ^ mask for mask in flip_masks})
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    edges = simhash.find_spanning_edges(
        make_df(spark, "node long, fingerprint long", signed_rows), radius, max_bucket
    )
    components = reference_components(fingerprints, radius)
    assert 1 < len(set(components.values())) < len(fingerprints)
    assert_same_rows(
        connected_components(edges),
        [pair for pair in components.items() if len({*pair}) > 1],
    )


def test_handles_noisy_and_empty_input(spark, as_at_scale):
    result = simhash.find_near_duplicates(
        corpora.make_noisy_documents(spark, {-5: "", 2: None, 3: "a b", 9: "A  B"})
    )
    assert_same_rows(result.drop("fingerprint"), [(-5, -5), (2, -5), (3, 3), (9, 3)])
    assert simhash.find_near_duplicates(corpora.make_documents(spark, [])).isEmpty()
