"""Test jump consistent hashing against a scalar implementation of the published algorithm."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendspark.llm import queries, sharding
from tests.llm.corpus import create_documents_df, make_edge_case_rows, write_corpus
from tests.support import column, collect_records


def scalar_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row["shard"] for row in rows)
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 100_000])
def test_jump_hash_matches_scalar_reference(shards):
    keys = [
        0,
        1,
        2**63,
        2**64 - 1,
        *(random.Random(n).getrandbits(64) for n in range(500)),
    ]

    actual = sharding.jump_hash(np.array(keys, np.uint64), shards)

    assert actual.tolist() == [scalar_jump_hash(key, shards) for key in keys]


def test_shards_are_balanced_and_adding_one_moves_minimal_rows(spark):
    docs = spark.range(34_000).toDF("doc_id")

    sharded_rows = collect_records(sharding.assign_shards(docs, 16))
    moved_rows = collect_records(sharding.rows_to_move(docs, 16, 17))

    assert_contiguous_slots(sharded_rows)
    assert all(
        1_950 < size < 2_300
        for size in Counter(row["shard"] for row in sharded_rows).values()
    )
    assert 1_850 < len(moved_rows) < 2_150 and {
        row["grown_shard"] for row in moved_rows
    } == {16}


def test_shard_assignment_is_independent_of_other_rows_and_key_type(spark):
    large_df = sharding.assign_shards(
        spark.range(300).toDF("doc_id").repartition(7), 16
    )
    small_df = sharding.assign_shards(
        spark.range(50).selectExpr("int(id) AS doc_id"), 16
    )

    assert column(large_df.orderBy("doc_id"), "shard")[:50] == column(
        small_df.orderBy("doc_id"), "shard"
    )


def test_hot_key_maps_to_one_shard_with_contiguous_slots(spark):
    docs = create_documents_df(
        spark, ["copy"] * 300 + [f"text {n}" for n in range(600)]
    )

    sharded_rows = collect_records(sharding.assign_shards(docs, 4, key="text"))

    assert_contiguous_slots(sharded_rows)
    assert len({row["shard"] for row in sharded_rows if row["text"] == "copy"}) == 1


@pytest.mark.parametrize("hot_id", [None, 7])
def test_slot_assignment_distributes_skewed_key_across_tasks(
    spark, monkeypatch, hot_id
):
    monkeypatch.setattr(sharding, "RUN_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    doc_id = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("id")).alias("doc_id")

    def collect_sharded_rows(num_partitions):
        sharded = sharding.assign_shards(
            session.range(0, 9_000, 1, num_partitions).select(doc_id), 4
        )
        return collect_records(sharded.withColumn("task", F.spark_partition_id()))

    first = collect_sharded_rows(2)
    second = collect_sharded_rows(3)

    assert_contiguous_slots(first)
    assert (
        len(first) == 9_000
        and max(Counter(row["task"] for row in first).values()) < 1_500
    )
    slots = [
        {(r["shard"], r["slot"]): r["doc_id"] for r in rows} for rows in (first, second)
    ]
    assert slots[0] == slots[1]


def test_sharding_query_returns_metadata_for_all_edge_case_rows(spark, tmp_path):
    sharded_rows = collect_records(
        queries.jump_sharding(spark, write_corpus(tmp_path, make_edge_case_rows()))
    )

    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded_docs
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows)
        == expected
    )
    assert all(
        row["law"] == "key" and row["grown_shard"] in (row["shard"], 16)
        for row in sharded_rows
    )
    assert_contiguous_slots(sharded_rows)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded = sharding.assign_shards(spark.range(500).toDF("doc_id"), 3)

    sharding.write_shards(sharded, str(tmp_path / "out"))

    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) > 100 and slots == list(range(len(slots)))


def test_shard_count_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_for_key("doc_id", 0)
