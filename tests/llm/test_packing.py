"""Test sequence packing against the reference tokenizer and exhaustive bin packing."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendspark.llm import packing, queries
from lendspark.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from lendspark.llm.word_cache import read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    read_corpus_texts,
    write_corpus,
)
from tests.support import create_df, collect_records


def expected_pieces(rows, capacity, tokenizer_file=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def validate_and_get_sequence_lengths(packed, capacity):
    """Assert chunks are contiguous and fit; return the (offset, length) pairs per sequence."""
    spans_by_sequence = defaultdict(list)
    for row in packed:
        spans_by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return list(spans_by_sequence.values())


def compute_min_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for these items and the minimum load of the last bin."""
        candidates = []
        for item in remaining:
            (bin_count, load), size = solve(remaining - {item}), lengths[item]
            candidates.append(
                (bin_count, load + size)
                if load + size <= capacity
                else (bin_count + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    improved_count = 0
    for seed in range(400):
        rng = random.Random(seed)
        low, high = rng.choice([(1, 100), (20, 50), (15, 45), (30, 36)])
        lengths = [
            rng.randint(low, high) for _ in range(rng.choice([0, 1, 5, 9, 10, 10]))
        ]

        bins = pack_by_bin_completion(lengths, 100, steps=50_000)

        assert sorted(size for bin_items in bins for size in bin_items) == sorted(
            lengths
        )
        assert all(sum(bin_items) <= 100 for bin_items in bins)
        assert (
            bin_count_lower_bound(lengths, 100)
            <= len(bins)
            == compute_min_bin_count(lengths, 100)
        )
        improved_count += len(bins) < len(best_fit_decreasing(lengths, 100))
    assert improved_count >= 5


@pytest.mark.parametrize("steps", [0, 500, 100_000])
def test_packs_all_items_when_step_budget_is_exhausted(steps):
    lengths = [random.Random(n).randint(400, 900) for n in range(2_000)]

    bins = pack_by_bin_completion(lengths, 2048, steps)

    assert Counter(size for bin_items in bins for size in bin_items) == Counter(lengths)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048)) - 20 * (steps > 500)


@pytest.mark.parametrize("file", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, file):
    alphabet = "aAsStzÉéßÿ×÷ªµ'.,!-<|>19 \n\x1c\x85́Σ😀"
    random_rows = [
        (n, "".join(random.Random(n).choices(alphabet, k=60))) for n in range(300)
    ]
    rows = [*make_edge_case_rows(), *random_rows]

    chunks = collect_records(
        packing.tokenize_and_chunk(create_documents_df(spark, rows), file, capacity=64)
    )

    expected = Counter(expected_pieces(rows, 64, file))
    assert Counter(tuple(row.values()) for row in chunks) == expected


def test_splits_only_documents_exceeding_sequence_length(spark):
    docs_df = create_documents_df(spark, ["a " * 2046, "a " * 2047, "a " * 2048])

    chunks = collect_records(
        queries.build_packing_plan(docs_df).orderBy("doc_id", "piece")
    )

    assert [row["length"] for row in chunks] == [2047, 2048, 2048, 1]
    assert len(validate_and_get_sequence_lengths(chunks, 2048)) == 3


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_query_packs_all_chunks_into_fewest_sequences(spark, tmp_path, sample, corpus):
    rows = (
        make_edge_case_rows()
        if corpus == "odd"
        else list(read_corpus_texts(sample).items())
    )

    packed = collect_records(
        queries.sequence_packing(spark, write_corpus(tmp_path, rows))
    )

    expected = Counter(
        (*metadata, crc32(ids)) for *metadata, ids in expected_pieces(rows, 2048)
    )
    assert Counter(tuple(row.values())[:5] for row in packed) == expected
    assert len(
        validate_and_get_sequence_lengths(packed, 2048)
    ) == bin_count_lower_bound([row["length"] for row in packed], 2048)


def test_identical_chunks_spread_across_pools_with_at_most_one_extra_sequence_per_pool(
    spark,
):
    chunks_df = create_df(spark, "doc_id long, length long", [(1, 10)] * 3_000)

    packed = collect_records(
        packing.pack_pieces(chunks_df, capacity=100, pool_size=500)
    )

    assert (
        len(packed) == 3_000
        and 300 < len(validate_and_get_sequence_lengths(packed, 100)) <= 306
    )


def test_chunks_round_trip_through_assembled_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        create_documents_df(spark, EDGE_CASE_TEXTS), queries.PACKING_TOKENIZER, 512
    )

    sequences = collect_records(
        packing.assemble_sequences(packing.pack_pieces(chunks_df, 512))
    )

    unpacked = {
        (segment["doc_id"], segment["piece"]): row["ids"][4 * segment["offset"] :][
            : 4 * segment["length"]
        ]
        for row in sequences
        for segment in row["segments"]
    }
    assert unpacked == {
        row[:2]: row[-1] for row in expected_pieces(enumerate(EDGE_CASE_TEXTS), 512)
    }
    assert all(len(row["ids"]) == 4 * row["length"] for row in sequences)


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_chunks_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(create_df(spark, "length long", [(5,), (length,)]))
