"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. The index is a regular table with one row per graph node. Each (query block, shard) pair is
searched independently, and the per-shard results are merged with a top-k window.

Inputs need `vec_id` and `embedding` columns. Rows are dropped if the id is null, or if the vector
is null, all zeros or has a null or non-finite component. Shorter vectors are zero-padded. Rows are
deduplicated by id, keeping the vector that sorts last.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.arrays import (
    expand_run_indices,
    flatten_list_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
)
from lendspark.llm.hnsw import HnswGraph, build_graph, scale_to_float32
from lendspark.sources.scratch import stage

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

# Takes a shard's graph, its full-precision vectors and a query batch; returns candidate nodes.
SearchFunction = Callable[[HnswGraph, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """Sharded HNSW index.

    `nodes` has `shard`, `node`, `vector`, `ids` (all ids with that vector) and `layers` (the node's
    adjacency list in each layer).
    """

    nodes: DataFrame
    shards: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = 16,
    beam: int = 100,
) -> VectorIndex:
    """Build an index over all valid rows.

    Duplicate vectors in a shard share one node so that they do not fill up the adjacency lists.
    """
    if degree < 2:
        raise ValueError(f"degree must be at least 2, not {degree}")

    def build_shard(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors, row_nodes = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        permutation = np.argsort(mix64(np.arange(1, len(vectors) + 1, dtype=np.uint64)))
        row_nodes, ids = np.unique(
            [np.argsort(permutation)[row_nodes.ravel()], ids], axis=1
        )
        graph = build_graph(vectors[permutation], degree, beam)
        node_ids = np.arange(len(vectors), dtype=np.int32)
        layers = [
            [links[n] for links in graph.layers if n < len(links)] for n in node_ids
        ]
        columns = {
            "shard": pa.repeat(shard["shard"][0], len(node_ids)),
            "node": node_ids,
            "vector": to_list_array(
                np.full(len(node_ids), vectors.shape[1]), vectors[permutation].ravel()
            ),
            "ids": to_list_array(np.bincount(row_nodes), ids),
            "layers": pa.array(layers, pa.list_(pa.list_(pa.int32()))),
        }
        return pa.table(columns)

    valid_df = _filter_valid_embeddings(embeddings)
    n_shards = max(-(-valid_df.count() // shard_rows), 1)
    sharded_df = (
        _deduplicate_by_id(valid_df)
        .withColumn("shard", _hash_partition_id(n_shards))
        .repartitionById(n_shards, "shard")
    )
    output_schema = "shard int, node int, vector array<double>, ids array<long>, layers array<array<int>>"
    return VectorIndex(
        stage(sharded_df.groupBy("shard").applyInArrow(build_shard, output_schema)),
        n_shards,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: int = 200,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`, the double-precision inner product
    of the original vectors. Ties go to the smaller id. The result is empty if there are no queries
    or no candidates.
    """

    def search_graph(
        graph: HnswGraph, vectors: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return graph.search(scale_to_float32(batch, axis=1), max(beam, k + 1))

    return _search(index, queries, k, search_graph, block_rows)


def exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Brute-force equivalent of `nearest_neighbours`, used as the ground truth for `recall`."""

    def search_brute_force(
        graph: HnswGraph, vectors: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-(batch @ vectors.T), axis=1)[:, : 2 * k + 1]

    return _search(index, queries, k, search_brute_force, block_rows)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, counting tied neighbours as correct."""
    thresholds = exact.groupBy("query_id").agg(F.min("score").alias("bar"))
    n_expected = exact.count()
    return (
        approximate.join(thresholds, "query_id").where("score >= bar").count()
        / n_expected
        if n_expected
        else 1.0
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = embeddings.select(F.col("vec_id").cast("long"), vector).where(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return df.where(is_finite & F.exists("vector", lambda component: component != 0))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    sizes, values = flatten_list_array(vectors)
    matrix = np.zeros((len(sizes), max(sizes.max(), min_width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    search_fn: SearchFunction,
    block_rows: int,
) -> DataFrame:
    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        batches = (
            _search_shard(nodes.sort_by("node"), block, k, search_fn)
            if nodes and block
            else []
        )
        return pa.Table.from_batches(batches, schema)

    def explode_range(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    valid_queries = _deduplicate_by_id(_filter_valid_embeddings(queries))
    n_blocks = max(-(-valid_queries.count() // block_rows), 1)
    nodes = index.nodes.select("*", explode_range("block", n_blocks))
    valid_queries = valid_queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        explode_range("shard", index.shards),
    )
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes, valid_queries = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (nodes, valid_queries)
    )
    output_schema = "query_id long, vec_id long, score double"
    candidates = nodes.cogroup(valid_queries).applyInArrow(search_shard, output_schema)

    # Spark also applies the rank limit before the shuffle, so each task sends k rows per query.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, search_fn: SearchFunction
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` neighbours of each query within one shard."""
    vectors = _to_matrix(nodes["vector"], flatten_list_array(block["vector"])[0].max())
    queries = _to_matrix(block["vector"], vectors.shape[1])
    query_ids = block["vec_id"].to_numpy()
    node_layers = nodes["layers"].combine_chunks()
    _, levels = expand_run_indices(node_layers.value_lengths().to_numpy())
    links_by_layer = (
        node_layers.flatten().filter(levels == level)
        for level in range(levels.max() + 1)
    )
    graph = HnswGraph(
        scale_to_float32(vectors),
        [
            flatten_list_array(links)[1].reshape(len(links), -1)
            for links in links_by_layer
        ],
    )
    id_counts, ids = flatten_list_array(nodes["ids"])
    id_offsets = sizes_to_offsets(id_counts)

    for start in range(0, len(queries), graph.wave):
        batch = queries[start : start + graph.wave]
        batch_ids = query_ids[start : start + graph.wave]
        candidates = search_fn(graph, vectors, batch)
        # Sum left to right so that identical vectors get exactly the same score in every shard.
        scores = np.cumsum(vectors[candidates] * batch[:, None, :], axis=2)[
            :, :, -1
        ].ravel()

        # A node's ids are sorted, so only the first k + 1 are needed (one may be the query's id).
        candidate_idx, id_idx = expand_run_indices(
            np.minimum(id_counts[candidates.ravel()], k + 1)
        )
        query_idx = candidate_idx // candidates.shape[1]
        neighbour_ids = ids[id_offsets[candidates.ravel()[candidate_idx]] + id_idx]
        order = np.lexsort((neighbour_ids, -scores[candidate_idx], query_idx))
        order = order[(neighbour_ids != batch_ids[query_idx])[order]]
        top_k = order[expand_run_indices(np.bincount(query_idx[order]))[1] < k]
        yield pa.record_batch(
            {
                "query_id": batch_ids[query_idx[top_k]],
                "vec_id": neighbour_ids[top_k],
                "score": scores[candidate_idx[top_k]],
            }
        )
