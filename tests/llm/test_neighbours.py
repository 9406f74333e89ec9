"""Test nearest neighbour search against a brute-force NumPy implementation."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendspark.llm import neighbours, queries
from lendspark.llm.hnsw import EMPTY_SLOT, build_graph
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_records

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors_by_id, query_ids, k):
    ids = np.array(list(vectors_by_id))
    vectors = np.array(list(vectors_by_id.values()), float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * np.array(vectors_by_id[query_id], float), axis=1)[
            :, -1
        ]
        top_indices = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        for rank, n in enumerate(top_indices, 1):
            neighbour = {"vec_id": int(ids[n]), "score": float(scores[n])}
            yield {"query_id": query_id, "rank": rank, **neighbour}


def search(spark, rows, k, **options):
    embeddings_df = with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = neighbours.build_index(embeddings_df, **options)
    return neighbours.nearest_neighbours(
        index, embeddings_df.where("vec_id % 20 = 0"), k, block_rows=100
    )


def generate_vectors(distribution, count=4_000):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 32))
    if distribution == "clustered":
        return 0.1 * vectors + rng.normal(size=(40, 32))[rng.integers(40, size=count)]
    if distribution == "crowded":
        vectors[::3] = vectors[0]
    return (
        vectors * rng.lognormal(size=(count, 1))
        if distribution == "uneven"
        else vectors
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "crowded", "uneven"])
def test_recall_is_high_across_shards_and_blocks(spark, shape):
    vectors_by_id = dict(enumerate(generate_vectors(shape).tolist()))

    actual = collect_records(search(spark, vectors_by_id.items(), 20, shard_rows=1_500))

    expected = list(
        brute_force_knn(vectors_by_id, range(0, len(vectors_by_id), 20), 20)
    )
    retrieved, relevant = (
        {(r["query_id"], r["vec_id"], r["score"]) for r in x}
        for x in (actual, expected)
    )
    assert len(actual) == len(expected) and len(retrieved & relevant) >= 0.97 * len(
        expected
    )


def test_hnsw_layers_shrink_and_have_no_duplicate_edges():
    graph = build_graph(generate_vectors("even", 1_100), degree=8, beam=40)

    assert [layer.shape for layer in graph.layers] == [
        (1_100, 17),
        (137, 8),
        (17, 8),
        (2, 8),
    ]
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            neighbour_ids = slots[slots != EMPTY_SLOT]
            assert 0 < len(neighbour_ids) == len(
                set(neighbour_ids) - {node}
            ) and neighbour_ids.max() < len(layer)


def test_query_ranks_correctly_and_has_high_recall_against_exact_search(
    spark, large_sample
):
    approximate_df = queries.nearest_neighbours(spark, large_sample)

    table = pq.read_table(f"{large_sample}/embeddings.parquet").to_pydict()
    vectors_by_id = dict(zip(table["vec_id"], table["embedding"]))
    embeddings_df = queries.read_table(spark, large_sample, "embeddings")
    index = neighbours.build_index(embeddings_df, shard_rows=500)
    exact_df = neighbours.exact_neighbours(
        index, embeddings_df.where("vec_id % 20 = 0"), 20
    )
    assert_same_rows(
        exact_df,
        list(
            brute_force_knn(
                vectors_by_id, [n for n in vectors_by_id if n % 20 == 0], 20
            )
        ),
    )
    assert 0.97 <= neighbours.recall(approximate_df, exact_df) <= 1
    rankings = defaultdict(list)
    for row in collect_records(approximate_df.orderBy("rank")):
        rankings[row["query_id"]].append((-row["score"], row["vec_id"]))
    assert all(
        len(ranking) == 20 and ranking == sorted(ranking)
        for ranking in rankings.values()
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        0: [1, 0],
        3: [2, 5],
        1: [2, -5],
        2: [2, 5],
        4: [-1e30, 1e-30],
        5: [3, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    rows = [
        *({**valid_vectors, 5: [3]}).items(),
        (0, [1, 0]),
        (3, [2, 5]),
        (3, [1, 1]),
        (None, [9, 9]),
    ]
    rows += [(20 * (1 + i), vector) for i, vector in enumerate(invalid_vectors)]

    assert_same_rows(
        search(spark, rows, 20), list(brute_force_knn(valid_vectors, [0], 20))
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    result_df = search(spark, rows, 20)

    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.count() == 0
    )
