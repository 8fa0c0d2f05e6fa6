import math

import numpy as np
import pytest

from tallyroute.llm import queries
from tallyroute.llm.permutation_index import IndexConfig, PermutationIndex
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import make_df

COLUMNS = "vec_id long, embedding array<double>"


def brute_force(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[other]), other)
            for other in vectors
            if other != query_id
        )
        neighbours += [
            (query_id, rank, other, distance)
            for rank, (distance, other) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_query_reaches_90_percent_recall_with_exact_distances(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(fetch_sql_rows(data_dir, "SELECT vec_id, embedding FROM embeddings"))
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark, as_if_large):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 8)).tolist()))
    vectors |= dict.fromkeys(range(0, 3000, 3), vectors[0])
    df = make_df(spark, vectors.items(), COLUMNS)
    index = PermutationIndex.build(
        df, IndexConfig(pivots=128, prefix=24, shard_rows=1000)
    )
    expected = [row[:3] for row in brute_force(vectors, range(20))]
    for rerank_share, recall in ((0.0, 0.9), (1.0, 1.0)):
        actual = index.search(
            df.where("vec_id < 20"), rerank_share=rerank_share, block_queries=6
        ).collect()
        assert len(actual) == len(expected) and len(
            {row[:3] for row in actual} & set(expected)
        ) >= recall * len(expected)


def test_maintains_recall_with_dense_near_duplicate_cluster(spark):
    points = np.random.default_rng(1).normal(size=(4000, 48))
    points[::3] = points[0] / 2 + points[::3] / 100
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, vectors.items(), COLUMNS)
    actual = {
        (row[0], row[2])
        for row in PermutationIndex.build(df).search(df.where("vec_id < 60")).collect()
    }
    assert (
        len(actual & {(row[0], row[2]) for row in brute_force(vectors, range(60))})
        >= 0.9 * 600
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [0.0, 4.0]), (3, [0.0, -4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 0.0])],
        COLUMNS,
    )
    actual = (
        PermutationIndex.build(df)
        .search(df.where("vec_id <> 2 AND vec_id <> 3"))
        .collect()
    )
    assert sorted(actual) == [(1, 1, 2, 5.0), (1, 2, 3, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    df = make_df(spark, rows, COLUMNS)
    assert PermutationIndex.build(df).search(df).collect() == []
