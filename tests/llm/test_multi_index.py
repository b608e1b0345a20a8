import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import queries
from feedwright.llm.multi_index import (
    Grid,
    IndexSettings,
    TopKAccumulator,
    build_index,
    search,
    filter_valid_vectors,
)
from feedwright.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import write_corpus


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    """Return the exact top-k by inner product as (query ID, rank, neighbour ID) tuples. IDs are row indices."""
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ]
        results += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark) -> tuple:
    """Clusters of vectors of very different lengths, of which a third are copies of one, in many small shards."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 15))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.2, (3000, 15)
    )
    vectors *= rng.lognormal(0, 0.4, (3000, 1))
    vectors[1::3] = vectors[1] * 3
    embeddings_df = make_df(
        spark, list(enumerate(vectors.tolist())), CORPUS_SCHEMAS["embeddings"]
    )
    settings = IndexSettings(
        sample_size=1000, cell_size=4, shard_size=300, block_size=40
    )
    return vectors, build_index(filter_valid_vectors(embeddings_df), settings)


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(1)
    first_codebook = rng.normal(size=(5, 2))
    second_codebook = rng.normal(size=(7, 3))
    query = rng.normal(size=4)
    augmented_query = np.append(query / np.linalg.norm(query), 0)
    distances = [
        np.linalg.norm(np.concatenate((c1, c2)) - augmented_query)
        for c1 in first_codebook
        for c2 in second_codebook
    ]
    visited = list(
        Grid(1.0, [first_codebook, second_codebook], np.full(35, 2)).traverse(query)
    )
    assert visited == [(cell, 2 * i) for i, cell in enumerate(np.argsort(distances))]


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
def test_top_k_pruning_preserves_ties_regardless_of_batching(scale):
    rng = np.random.default_rng(5)
    vectors = scale * rng.normal(size=(40, 37))[rng.integers(40, size=2000)]
    query_ids = np.arange(0, 2000, 25)
    shuffled_ids = rng.permutation(2000)
    top_k = TopKAccumulator(query_ids, vectors[query_ids], 10)
    for ids in np.split(shuffled_ids, np.sort(rng.integers(2000, size=150))):
        for query_indices in np.array_split(
            rng.permutation(len(query_ids)), rng.integers(1, 9)
        ):
            top_k.offer(query_indices, ids, vectors[ids])
    assert top_k.table()["id"].to_pylist() == [
        neighbour_id for _, _, neighbour_id in brute_force_knn(vectors, query_ids, 10)
    ]


def test_sample_search_meets_recall_target_with_exact_scores(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_corpus_table(spark, sample_dir, "embeddings")
            )
        ]
    )
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.93
    np.testing.assert_allclose(
        [row[3] for row in actual],
        [vectors[row[0]] @ vectors[row[2]] for row in actual],
        1e-12,
    )


def test_queries_outside_calibration_sample_meet_recall_without_full_scan(clustered):
    vectors, index = clustered
    result = search(
        index, index.entries.filter(F.col("id") % 5 == 0), 10, trial_size=150
    )
    assert index.entries.count() == len(vectors) and result.budget < len(vectors) / 2
    assert (
        recall(
            collect_sorted_rows(result.neighbours),
            brute_force_knn(vectors, range(0, 3000, 5), 10),
        )
        >= 0.9
    )


def test_full_recall_matches_brute_force_and_breaks_ties_by_lowest_id(clustered):
    vectors, index = clustered
    result = search(index, index.entries.filter(F.col("id") % 50 == 0), 10, recall=1.0)
    assert collect_sorted_rows(result.neighbours.drop("score")) == brute_force_knn(
        vectors, range(0, 3000, 50), 10
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (-20, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows)).drop(
            "trial_recall"
        )
    ) == [
        (-20, 1, 2, 0.0),
        (-20, 2, 0, -1.0),
        (-20, 3, 3, -2.0),
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, -20, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    vectors_df = filter_valid_vectors(
        make_df(spark, [(1, [1.0, 2.0])], CORPUS_SCHEMAS["embeddings"])
    )
    assert (
        collect_sorted_rows(
            search(build_index(vectors_df.filter("id < 0")), vectors_df, 5).neighbours
        )
        == []
    )
