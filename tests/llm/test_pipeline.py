"""Test the pipeline on synthetic cases, and every operator and stage on edge-case tables."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendspark.llm import (
    class_lm,
    jaccard,
    language,
    licenses,
    packing,
    pieces,
    quality,
    queries,
    secrets,
    sharding,
)
from lendspark.sources.scratch import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, column, collect_records

# Operators that add columns, each paired with the conflicting input columns it overwrites.
ANNOTATORS = {
    "licenses": (licenses.scan_licenses, {"licenses"}),
    "secrets": (secrets.find_secrets, {"secrets"}),
    "shards": (lambda docs: sharding.assign_shards(docs, 3), {"shard", "slot"}),
    "language": (
        lambda docs: language.identify_language(
            docs, language.fit_language_model(docs)
        ),
        {"lang_pred", "score"},
    ),
    "quality": (
        lambda docs: quality.evaluate_quality(
            docs, quality.fit_quality_model(docs, docs)
        ),
        {"kept"},
    ),
    "pieces": (
        lambda docs: pieces.decode_pieces(
            pieces.encode_pieces(docs, queries.PIECE_MODEL), queries.PIECE_MODEL
        ),
        {"ids", "decoded"},
    ),
    "placement": (
        lambda docs: packing.pack_pieces(docs.withColumn("length", F.lit(500))),
        {"length", "sequence_id", "offset"},
    ),
}
SUMMARISERS = {
    "scores": lambda docs: class_lm.score_texts(
        docs, class_lm.fit_class_model(docs, rounds=1)
    ),
    "classes": lambda docs: jaccard.similarity_classes(jaccard.build_index(docs)),
}
parametrize_edge_case_tables = pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd", "empty"]
)


@parametrize_edge_case_tables
@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_rows_and_unrelated_columns(spark, name, rows):
    annotate, overwritten_columns = ANNOTATORS[name]

    result = annotate(with_conflicting_columns(create_documents_df(spark, rows)))

    records = collect_records(result)
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(
        (row["doc_id"], row["text"], row["lang"]) for row in records
    ) == Counter(rows)
    for row in records:
        assert {
            col_name
            for col_name in [*CONFLICTING_COLUMNS, "dotted.name"]
            if row[col_name] != "extra"
        } == overwritten_columns


@parametrize_edge_case_tables
@pytest.mark.parametrize("name", SUMMARISERS)
def test_summarisers_return_one_row_per_input_row(spark, name, rows):
    result = SUMMARISERS[name](
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    assert Counter(column(result, "doc_id")) == Counter(row[0] for row in rows)


@parametrize_edge_case_tables
@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_tables(spark, tmp_path, name, apply, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))

    result = stage(
        apply(spark, docs, write_corpus(tmp_path, rows, [(100, 1, 0), (None, None, 0)]))
    )

    id_counts = Counter(column(result, "doc_id"))
    # Three rows share doc_id 100, two of them exact duplicates. doc_id 0 has null text.
    expected = {"language_id": (3, 0), "quality_rules": (3, 0), "jaccard_join": (2, 1)}
    assert (id_counts[100], id_counts[0]) == (
        expected.get(name, (3, 1)) if rows else (0, 0)
    )
    assert name == "sequence_packing" or result.dtypes == docs.dtypes


def test_sequences_can_be_assembled_from_final_stage_output(spark, tmp_path):
    docs = create_documents_df(
        spark, [generate_text(n, size) for n, size in enumerate([3_000, 300, 200, 0])]
    )

    packed = stage(corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)))

    sequences = collect_by_key(packing.assemble_sequences(packed), "sequence_id")
    reconstructed = {}
    for row in collect_records(packed):
        ids = sequences[row["sequence_id"]]["ids"][4 * row["offset"] :][
            : 4 * row["length"]
        ]
        assert crc32(ids) == row["ids_crc32"]
        reconstructed[row["doc_id"], row["piece"]] = ids
    chunks = collect_records(
        packing.tokenize_and_chunk(docs, queries.PACKING_TOKENIZER)
    )
    assert reconstructed == {
        (row["doc_id"], row["piece"]): row["ids"] for row in chunks
    }


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 120, "ab"[n % 2] * 2), "ab"[n % 2] * 2) for n in range(60)
    ]
    low_quality = [
        (100 + n, generate_text(-n, 120).replace(" ", " $$$ "), "aa")
        for n in range(1, 9)
    ]
    # The token is fake test data.
    secret_row = (300, f'{generate_text(300, 120)} token = "abc123def456"', "aa")
    duplicates = [(200, clean[0][1], "aa"), (201, f"{clean[2][1]} ka ko", "aa")]
    digits_row = (90, "1 2 3 4 5 6 7 8 9 10 11", "aa")
    short_row = (100, "ka ko", "aa")
    rows = [*clean, digits_row, short_row, *low_quality, *duplicates, secret_row]
    folder = write_corpus(tmp_path, rows, [(n, 1, 0) for n in range(30)])

    docs = create_documents_df(spark, rows)
    outputs = []
    for _, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, folder))
        outputs.append(collect_by_key(docs, "doc_id"))

    inputs = [{row[0] for row in rows}, *outputs]
    dropped_ids = [
        sorted(set(before) - set(after)) for before, after in zip(inputs, outputs)
    ]
    assert dropped_ids == [[90], list(range(100, 109)), [200, 201], [], []]
    redacted = outputs[3][300]
    assert redacted["text"].endswith(' [SECRET]"') and redacted["n_chars"] == len(
        redacted["text"]
    )
    assert all(outputs[3][n]["text"] == text for n, text, _ in clean)
    pipeline_output = collect_by_key(corpus_pipeline.run(spark, folder), "doc_id")
    assert {n: row["ids_crc32"] for n, row in pipeline_output.items()} == {
        n: row["ids_crc32"] for n, row in outputs[4].items()
    }
