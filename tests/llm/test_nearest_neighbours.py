"""Tests for inverted multi-index search against brute-force k-nearest neighbours."""

import numpy as np
import pytest

from factorlake.llm import queries
from factorlake.llm.multi_index import Codebooks
from factorlake.llm.nearest_neighbours import (
    IndexConfig,
    build_index,
    nearest_neighbours,
    estimate_probes_for_recall,
    search,
)
from tests.builders import INF, NAN, rows, table
from tests.llm.corpora import (
    fail_first_task_attempt,
    sample_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids, k=5
) -> list[tuple[int, int, int, float]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    neighbours = []
    for query_id in sorted(query_ids):
        query_row = np.flatnonzero(ids == query_id)[0]
        scores = (matrix * matrix[query_row]).sum(axis=1) / (norms * norms[query_row])
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query_row][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [
            np.concatenate((first, second))
            for first in codebooks.first
            for second in codebooks.second
        ]
    )
    distances = ((centroids - query / np.linalg.norm(query)) ** 2).sum(axis=1)
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()
    assert codebooks.cells(query[None]).tolist() == [distances.argmin()]


def test_recall_on_sample_data(spark, sample):
    vectors = dict(sample_rows(sample, "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    result_df = queries.similar_vectors(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = rows(result_df)
    similarities = {
        (row[0], row[2]): row[3]
        for row in brute_force_knn(vectors, query_ids, len(vectors))
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(similarities[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert recall(actual, brute_force_knn(vectors, query_ids)) >= 0.9


def test_clustered_vectors_reach_target_recall_with_few_probes():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.15 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(VECTORS_SCHEMA, vectors.items())
    index = build_index(
        vectors_df, IndexConfig(cell_rows=1, sample_rows=2000, block_rows=40)
    )
    n_probes = estimate_probes_for_recall(index, 5, 0.98)
    assert index.cell_sizes.sum() == len(vectors)
    assert n_probes < np.count_nonzero(index.cell_sizes) / 10
    actual = rows(search(index, vectors_df.filter("vec_id % 5 = 0"), 5, n_probes))
    assert recall(actual, brute_force_knn(vectors, range(0, 6000, 5))) >= 0.95


def test_duplicate_vectors_split_across_blocks_break_ties_by_lowest_id():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 6))
    points[::3] = points[0]
    points[1::6] = points[0] * 2.0 ** rng.integers(-5, 5, size=(100, 1))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(VECTORS_SCHEMA, vectors.items())
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        recall=1,
        settings=IndexConfig(block_rows=25),
    )
    assert rows(result_df) == brute_force_knn(vectors, range(0, 600, 4))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    valid_records = [
        (0, [1e-200, 0.0]),
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (1, [0.0, 1.0]),
        (2, [-2.0]),
    ]
    vectors_df = table(
        VECTORS_SCHEMA,
        [
            *valid_records,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
            (3, [0.0, 0.0, 5.0]),
        ],
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "vector", "cell", "score", "rank", "key"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert rows(result_df) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 3, 0.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("records", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(records):
    assert (
        rows(
            nearest_neighbours(
                table(VECTORS_SCHEMA, records), table(VECTORS_SCHEMA, records)
            )
        )
        == []
    )


def test_search_recovers_from_task_failures(without_stack_traces):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(80, 4)).tolist()))
    vectors_df = fail_first_task_attempt(table(VECTORS_SCHEMA, vectors.items()))
    assert rows(
        nearest_neighbours(vectors_df, vectors_df, recall=1)
    ) == brute_force_knn(vectors, vectors)
