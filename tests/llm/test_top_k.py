import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartstrata.llm import queries
from cartstrata.llm.cover_tree import CoverTree, DualTreeSearch
from cartstrata.llm.top_k import quantize, find_top_k


def brute_force(query_vectors: dict, corpus: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(map(int.__mul__, query, vector))
            for vec_id, vector in corpus.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<long>")


def make_clustered_vectors(count: int, dimensions: int, noise: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.integers(-200, 200, (12, dimensions))
    offsets = rng.integers(-noise, noise + 1, (count, dimensions))
    return centroids[rng.integers(0, 12, count)] + offsets


def test_nodes_cover_their_points_and_children_have_smaller_radii():
    tree = CoverTree(np.arange(800), make_clustered_vectors(800, 4, 30))
    for node, (start, size) in enumerate(zip(tree.start, tree.size)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        if len(children := tree.children(np.array([node]))):
            assert (
                tree.start[children[0]] == start and tree.size[children].sum() == size
            )
            assert tree.radius[children].max() < tree.radius[node]


@pytest.mark.parametrize(
    ("dimensions", "noise", "most_scored"),
    [(3, 20, 0.25), (64, 3, 0.25), (8, 0, 0.1), (64, 900, 1)],
)
def test_search_is_exact_and_prunes_clustered_vectors(dimensions, noise, most_scored):
    vectors = make_clustered_vectors(3000, dimensions, noise)
    ids = np.random.default_rng(1).permutation(3000)
    search = DualTreeSearch(
        CoverTree(ids[:300], vectors[:300]), [CoverTree(ids, vectors)], 5
    )
    scores = vectors[:300] @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    expected = {
        (ids[query_index], ids[neighbor_index], row[neighbor_index])
        for query_index, row in enumerate(scores)
        for neighbor_index in np.lexsort((ids, -row))[:5]
    }
    assert set(zip(*search.results())) == expected
    assert search.pairs_scored <= most_scored * scores.size


def test_blockwise_search_matches_brute_force_with_duplicate_vectors(spark):
    vectors = make_clustered_vectors(600, 6, 2)
    vectors[::3], vectors[10] = vectors[0], 0
    corpus = dict(enumerate(vectors.tolist()))
    query_vectors = {
        vec_id: vector for vec_id, vector in corpus.items() if vec_id % 5 == 0
    }
    input_dfs = table(spark, query_vectors.items()), table(spark, corpus.items())
    result_df = find_top_k(*input_dfs, 5, block_bytes=5600, tree_rows=20)
    assert sorted(result_df.collect()) == brute_force(query_vectors, corpus, 5)


def test_scores_from_one_tree_prune_the_next():
    vectors = make_clustered_vectors(1000, 8, 20)
    ids = np.arange(1000)
    query_tree = CoverTree(ids[:100], vectors[:100])
    high_score_tree = CoverTree(ids, vectors)
    low_score_tree = CoverTree(ids + 1000, vectors // 100)
    baseline, combined = (
        DualTreeSearch(query_tree, trees, 5)
        for trees in ([high_score_tree], [high_score_tree, low_score_tree])
    )
    assert np.array_equal(baseline.results(), combined.results())
    assert combined.pairs_scored == baseline.pairs_scored + 100


def test_vectors_are_not_padded_to_longest_vector(spark):
    # Padding every vector to the maximum length would require 32 GB.
    corpus = dict(enumerate(make_clustered_vectors(8000, 3, 50).tolist())) | {
        8000: [1] * 500_000
    }
    query_vectors = {vec_id: corpus[vec_id] for vec_id in (0, 1, 8000)}
    result_df = find_top_k(
        table(spark, query_vectors.items()), table(spark, corpus.items()), 3
    )
    assert sorted(result_df.collect()) == brute_force(query_vectors, corpus, 3)


def test_handles_invalid_vectors_duplicates_column_collisions_and_empty_input(spark):
    valid_vectors = {
        1: [3, -4],
        2: [],
        3: [1, 2, 3],
        4: [2**31 + 1, 1],
        5: [2**31 + 1, 2],
    }
    dirty_rows = [
        (1, [3, -4]),
        (3, [9]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    df = table(spark, [*valid_vectors.items(), *dirty_rows])
    df = df.withColumns(dict.fromkeys(["id", "vector", "rank", "score"], lit("x")))
    assert sorted(find_top_k(df, df, 9).collect()) == brute_force(
        valid_vectors, valid_vectors, 9
    )
    assert (
        find_top_k(df, df.limit(0), 3).collect()
        == find_top_k(df.limit(0), df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize("embedding", 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None, [2**63 - 1]]


def test_nearest_embeddings_matches_reference_sql(spark, large_data):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{large_data}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert sorted(queries.nearest_embeddings(spark, large_data).collect()) == sorted(
        expected
    )
