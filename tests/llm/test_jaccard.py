"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from lendspark.definitions import build_definition_sql
from lendspark.llm import jaccard, queries, token_groups
from lendspark.llm.components import connected_components
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df, collect_records


def shingles(text, size):
    tokens = words(text, lower=True)
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return frozenset(tuple(tokens[n : n + size]) for n in starts)


def links(shingle_sets, threshold_percent):
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield a, b, len(left & right), len(left | right)


def find_connected_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return component


def expected_classes(rows, shingle_size, threshold_percent):
    shingle_sets = {n: shingles(row[1], shingle_size) for n, row in enumerate(rows)}
    for n, members in find_connected_components(
        shingle_sets, links(shingle_sets, threshold_percent)
    ).items():
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield rows[n][0], len(shingle_sets[n]), min(ids, default=None), len(members)


def generate_near_duplicates(count):
    """Generate (doc_id, text) rows, mostly edits of earlier texts, some with a shared prefix."""
    rng, texts = random.Random(0), []
    for i in range(count):
        if i % 12 == 0:
            prefix = "" if i % 24 else generate_text("passage", 30)
            tokens = words(f"{prefix} {generate_text(i, i % 90)}")
        else:
            tokens = words(rng.choice(texts[-15:]))
            edit_pos = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
            tokens[edit_pos : edit_pos + rng.randint(0, 2)] = words(
                generate_text(-i, rng.randint(0, 2)).upper()
            )
        texts.append(" ".join(tokens))
    return list(zip(rng.sample(range(10_000), count), texts))


@pytest.mark.parametrize(
    "size, percent, group_tokens", [(3, 90, 200), (5, 80, 1), (1, 50, 10**5)]
)
def test_classes_and_pairs_are_exact_regardless_of_group_size(
    spark, size, percent, group_tokens
):
    rows = generate_near_duplicates(400)

    index = jaccard.build_index(
        create_documents_df(spark, rows), size, percent, group_tokens
    )

    actual = Counter(map(tuple, jaccard.similarity_classes(index).collect()))
    assert actual == Counter(expected_classes(rows, size, percent))
    min_id_by_shingles = {
        shingles(text, size): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    distinct_sets = dict(
        sorted(
            (doc_id, shingle_set) for shingle_set, doc_id in min_id_by_shingles.items()
        )
    )
    pairs = sorted(map(tuple, jaccard.find_similar_pairs(index).collect()))
    assert len(pairs) > 100 and pairs == sorted(links(distinct_sets, percent))
    expected_groups = {
        n: min_id_by_shingles[shingles(text, size)] if words(text) else n
        for n, text in rows
    }
    assert dict(jaccard.get_duplicate_groups(index).collect()) == expected_groups


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    lengths = zip("aabb", (12, 11, 11, 10))
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(count)) for prefix, count in lengths
    ]
    extra_texts = [
        *boundary_texts,
        "Two words",
        "two\nWORDS",
        "words two",
        "É",
        "é",
        generate_text("long", 59_000),
    ]
    rows = [*make_edge_case_rows(), *enumerate(extra_texts, 200)]

    actual = jaccard.similarity_classes(
        jaccard.build_index(create_documents_df(spark, rows), 3, 90)
    ).collect()

    assert Counter(map(tuple, actual)) == Counter(expected_classes(rows, 3, 90))
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[n] for n in range(200, 210)] == [
        200,
        200,
        202,
        203,
        204,
        204,
        206,
        207,
        208,
        10,
    ]


def test_query_matches_sql_definition(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = (
            connection.sql(build_definition_sql("similarity_classes"))
            .to_arrow_table()
            .to_pylist()
        )

    assert_same_rows(queries.jaccard_join(spark, sample), expected)


def test_group_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_open_pairs = jaccard._open_pairs

    def spy_open_pairs(index, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_open_pairs(index, pairs_df, *args)

    monkeypatch.setattr(jaccard, "_open_pairs", spy_open_pairs)
    docs_df = create_documents_df(
        spark, [f"{generate_text(0, 100)} copy{n}" for n in range(3_000)]
    )
    index = jaccard.build_index(docs_df, 3, 90, group_tokens=2_000)

    assert {
        row.component_size for row in jaccard.similarity_classes(index).collect()
    } == {3_000}
    assert 100 < index.groups.count() and sum(pair_counts) < 2 * index.groups.count()


def test_group_pair_is_pruned_when_similarity_bound_is_below_threshold(monkeypatch):
    monkeypatch.delattr(token_groups, "_blocks")
    left, right = (
        token_groups.Group.of(
            np.arange(2), np.array([10, 10]), np.r_[n : n + 10, 100:110]
        )
        for n in (0, 5)
    )
    right = right._replace(
        union=np.where(right.union >= 108, right.union + 50, right.union)
    )

    assert not token_groups.links_between(left, right, 90).any()


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, generate_text(1, 50)),
    ]
    rows += [(8, None), (9, ""), (None, "no id"), (None, "NO ID")]

    deduplicated = collect_records(
        jaccard.drop_near_duplicates(create_documents_df(spark, rows))
    )

    assert Counter(row["doc_id"] for row in deduplicated) == {3: 2, 8: 1, 9: 1, None: 1}
    assert {row["text"] for row in deduplicated if row["doc_id"] == 3} == {
        f"{text} more",
        generate_text(1, 50),
    }


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    nodes = random.Random(0).sample(range(1_000), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], n) for n in nodes[200:390]),
    ]
    edges += [
        (nodes[398], nodes[399]),
        (nodes[399], nodes[398]),
        (nodes[397], nodes[397]),
    ]

    actual = connected_components(create_df(spark, "a long, b long", edges)).collect()

    roots = {
        node: min(members)
        for node, members in find_connected_components(nodes, edges).items()
    }
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
