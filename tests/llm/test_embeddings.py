import math

import duckdb
import numpy as np
import pytest

from claimbook.llm import queries
from claimbook.llm.embeddings import find_near_duplicate_vectors, choose_lsh_params
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
)


def make_clustered_vectors(rng):
    """Generate a large dense cluster with duplicates, near-threshold clusters, and a long chain."""
    centres = rng.standard_normal((8, 16))
    angles = np.arange(12)[:, None] * 0.2
    vectors = [
        centres[0] + 0.03 * rng.standard_normal((60, 16)),
        centres[[0] * 30],
        centres[rng.integers(0, 6, 150)] + 0.27 * rng.standard_normal((150, 16)),
        np.cos(angles) * centres[6] + np.sin(angles) * centres[7],
        rng.standard_normal((40, 16)),
    ]
    return (
        rng.permutation(np.concatenate(vectors)).astype(np.float32).astype(np.float64)
    )


@pytest.mark.parametrize("tile_side", [12, 512])
def test_near_duplicates_match_all_pairs_reference(spark, tile_side):
    rng = np.random.default_rng(0)
    vectors = make_clustered_vectors(rng)
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = corpora.find_min_reachable_nodes(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        zip(component_ids, vectors.tolist(), labels.tolist(), strict=True),
    )
    assert_same_rows(
        find_near_duplicate_vectors(df, tile_side=tile_side),
        [
            (n, int(adjacency[n].sum()) - 1, root, root == n)
            for n, root in component_ids.items()
        ],
    )


@pytest.mark.parametrize("n_vectors", [1, 10**5, 10**10])
def test_lsh_params_bound_miss_rate_and_bucket_size(n_vectors):
    n_planes, n_tables = choose_lsh_params(n_vectors, 0.93, 1e-4)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** n_planes) ** n_tables <= 1e-4
    assert n_vectors / 2**n_planes <= 128


def test_query_matches_reference_sql_on_edge_case_vectors(spark, tmp_path):
    edge_cases = [
        (vector, 1)
        for vector in (
            *INVALID_EMBEDDINGS,
            [1e30, 2e30],
            [1e-30, 2e-30],
            [1.0, 2.0, 0.0],
        )
    ]
    edge_cases += [([1.0, 2.0], None), ([1.0, 2.0], 2), ([-1.0, -2.0], 1)]
    df = make_df(
        spark, VECTORS_SCHEMA, [(n, *row) for n, row in enumerate(edge_cases * 2, -4)]
    )
    folder = corpora.write_tables(tmp_path, embeddings=df.toArrow())
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.EMBEDDING_COMPONENTS_SQL).fetchall()
    assert sorted(row[1] for row in expected) == [0] * 14 + [1] * 6 + [3] * 4
    assert_same_rows(queries.embedding_components(spark, folder), expected)


def test_handles_noisy_and_empty_input(spark, as_at_scale):
    rows = [(1, [1.0], 0), (2, [3.0], 0), (2, [3.0], 0), (2, None, 0), (None, [1.0], 0)]
    result = find_near_duplicate_vectors(
        corpora.with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    )
    assert_same_rows(result, [(1, 1, 1, True), (2, 1, 1, False)])
    assert find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).isEmpty()
