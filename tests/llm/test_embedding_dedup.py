import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import create_arrow_table, assert_rows, create_df
from tests.llm.corpus import find_components, add_placeholder_columns
from threadmill.llm import queries
from threadmill.llm.embedding_dedup import PStableLSH, group_near_duplicate_embeddings

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_embeddings():
    """Generate large and small near-duplicate clusters, a chain, exact duplicates and singletons."""
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((150, 32))
    vectors = [centers[0] + 0.13 * rng.standard_normal(32) for _ in range(120)]
    vectors += [center * rng.uniform(0.1, 9) for center in centers[1:]]
    vectors += [center + 0.15 * rng.standard_normal(32) for center in centers[1:40]]
    vectors += [np.pad([math.cos(n / 6), math.sin(n / 6)], (0, 30)) for n in range(20)]
    vectors += vectors[:3] * 4
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (id_, vector.tolist(), int(id_ % 9 == 0)) for id_, vector in zip(ids, vectors)
    ]


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_components(ids, ids[np.argwhere(adjacency)])
    return [
        (id_, n - 1, roots[id_], roots[id_] == id_)
        for id_, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_tiled_buckets_match_brute_force(unaided_spark):
    rows = make_clustered_embeddings()
    lsh = PStableLSH(recall=1 - 1e-9, n_projections=4, tile_rows=25)
    groups = group_near_duplicate_embeddings(
        create_df(unaided_spark, SCHEMA, rows), ["label"], lsh
    )
    assert_rows(groups, brute_force(rows))


def test_lsh_meets_target_recall_at_similarity_threshold():
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((4000, 64, 2)))[0]
    vectors = bases[:, :, 0]
    orthogonal = bases[:, :, 1]
    buckets = PStableLSH().buckets
    collided = (
        buckets(vectors)
        == buckets(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)
    ).any(axis=1)
    assert collided.mean() > 0.98
    assert (buckets(vectors) == buckets(orthogonal)).sum() <= 1


def test_buckets_are_independent_of_batching_and_hash_table_selection():
    vectors = np.random.default_rng(2).standard_normal((200, 48))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    buckets = PStableLSH().buckets
    unbatched = np.concatenate(
        [buckets(vector[None], slice(5, 17)) for vector in unit_vectors]
    )
    assert (unbatched == buckets(unit_vectors)[:, 5:17]).all()
    assert buckets(unit_vectors, slice(0)).shape == (200, 0)


def test_edge_case_vectors_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0], 1), (24, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (32, [1e-300, 0.0], 1),
    ]
    df = add_placeholder_columns(
        create_df(spark, SCHEMA, rows + duplicates), "node", "identity", "kept"
    )
    expected = [(id_, 0, id_, True) for id_, *_ in rows]
    expected += [(id_, 3, 30, id_ == 30) for id_, *_ in duplicates]
    assert_rows(group_near_duplicate_embeddings(df, ["label"]), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicate_embeddings(create_df(spark, SCHEMA, [])).count() == 0


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="between 0 and 1"):
        PStableLSH(recall=1.0)


def test_query_has_high_recall_and_no_false_positives(spark, tmp_path):
    rows = make_clustered_embeddings()
    pq.write_table(create_arrow_table(SCHEMA, rows), tmp_path / "embeddings.parquet")
    actual = {
        row.vec_id: row
        for row in queries.embedding_duplicates(spark, str(tmp_path)).collect()
    }
    expected = brute_force(rows)
    assert all(
        actual[id_].n_links <= n and actual[id_].component_id >= root
        for id_, n, root, _ in expected
    )
    assert sum(row.n_links for row in actual.values()) >= 0.98 * sum(
        row[1] for row in expected
    )
