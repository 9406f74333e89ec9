"""Test quality rules against a pure-Python reference and held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from lendspark.llm import quality, queries
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_texts,
    words,
    write_corpus,
)
from tests.support import column, create_df, collect_records

STATISTICS_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_statistics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed


@pytest.mark.parametrize("corpus", ["made", "sample"])
def test_statistics_match_python_reference(spark, tmp_path, sample, corpus):
    fragments = [
        "a",
        "A",
        "é",
        "#|",
        "a b c d e ",
        " ",
        "\n",
        "\n",
        "\r",
        "abcdefgh",
        "abcdefghi",
    ]
    random_rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n % 60))) for n in range(300)
    ]
    rows = (
        list(read_corpus_texts(sample).items())
        if corpus == "sample"
        else [*make_edge_case_rows(), *random_rows]
    )

    scored_rows = collect_records(
        queries.quality_rules(spark, write_corpus(tmp_path, rows))
    )

    actual = Counter(
        tuple(row[name] for name in STATISTICS_COLUMNS) for row in scored_rows
    )
    assert actual == Counter(expected_statistics(*row[:2]) for row in rows)
    # Without labels there are no trusted documents, so the log ratio does not affect filtering.
    assert all(
        row["log_ratio"] == 0 and row["kept"] != row["base_failed"]
        for row in scored_rows
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = [generate_text(seed, 30) for seed in range(3)]
    raw = [*trusted, "ka!! ko!! ka!! to", "ka, ka"]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    model = quality.fit_quality_model(
        create_documents_df(spark, raw), create_documents_df(spark, trusted), 1 << 20, 1
    )

    trusted_counts, raw_counts = (
        Counter(g for text in texts for g in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log((trusted_counts[g] + 1) / (raw_counts[g] * trusted_fraction + 1))
            for g in extract_ngrams(t)
        ]
        for t in raw
    ]
    scores = column(
        quality.evaluate_quality(create_documents_df(spark, raw), model), "log_ratio"
    )
    assert scores == pytest.approx(
        [sum(doc_ratios) / len(doc_ratios) for doc_ratios in log_ratios]
    )


def test_model_separates_held_out_low_quality_and_clean_text(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    trusted = quality.select_trusted_documents(docs, labels.where("doc_id % 2 = 0"))

    scored = quality.evaluate_quality(docs, quality.fit_quality_model(docs, trusted))

    held_out = collect_records(
        scored.join(labels, "doc_id").where("doc_id % 2 = 1 AND NOT base_failed")
    )
    low_quality_kept = [row["kept"] for row in held_out if not row["quality"]]
    assert all(row["kept"] for row in held_out if row["quality"])
    assert len(low_quality_kept) > 5 and sum(low_quality_kept) <= 0.1 * len(
        low_quality_kept
    )


def test_clean_text_is_kept_regardless_of_unlabelled_duplicates(spark):
    clean = [generate_text(seed, 120) for seed in range(400)]
    duplicated_text = " ".join(f"{generate_text(-n, 1)} name{n}" for n in range(60))
    low_quality_text = generate_text("junk", 120).replace(" ", " $$$ ")

    def score_with_duplicates(n_copies):
        raw = create_documents_df(
            spark, [*clean, *[duplicated_text, low_quality_text] * n_copies]
        )
        model = quality.fit_quality_model(raw, create_documents_df(spark, clean[:200]))
        return collect_records(
            quality.evaluate_quality(
                create_documents_df(spark, [duplicated_text, low_quality_text]), model
            )
        )

    baseline_rows = score_with_duplicates(1)
    duplicated_rows = score_with_duplicates(400)

    assert [row["kept"] for row in duplicated_rows] == [True, False]
    for baseline_row, duplicated_row in zip(baseline_rows, duplicated_rows):
        assert duplicated_row["log_ratio"] == pytest.approx(
            baseline_row["log_ratio"], abs=0.01
        )


def test_unlabelled_near_duplicates_are_scored_as_one_document(spark):
    clean = [generate_text(seed, 120) for seed in range(400)]
    duplicated_text = " ".join(f"{generate_text(-n, 1)} name{n}" for n in range(60))
    low_quality_text = generate_text("junk", 120).replace(" ", " $$$ ")

    def replace_word(text, index):
        tokens = words(text)
        tokens[index % len(tokens)] = generate_text(f"edit {index}", 1)
        return " ".join(tokens)

    near_duplicates = [
        replace_word(text, index)
        for text in (duplicated_text, low_quality_text)
        for index in range(400)
    ]
    raw = create_documents_df(spark, [*clean, *near_duplicates])
    trusted = create_documents_df(spark, clean[:200])

    filtered = quality.filter_by_quality(raw, quality.fit_quality_model(raw, trusted))

    assert sorted(column(filtered, "doc_id")) == list(range(800))


def test_near_duplicate_counts_exclude_texts_sharing_only_a_footer(spark):
    text = generate_text("text", 200)
    footer = generate_text("footer", 12)
    duplicates = [text, text, text.upper(), f"{text} more", "two words", "two words"]
    unrelated = [
        None,
        None,
        "",
        "",
        *(f"{generate_text(seed, 200)} {footer}" for seed in range(50)),
    ]
    docs = create_documents_df(spark, [*duplicates, *unrelated])

    counts = quality.count_near_duplicates(docs)

    joined = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash").join(
        counts, "text_hash"
    )
    assert dict(joined.select("doc_id", "count").collect()) == dict(
        enumerate([4, 4, 4, 4, 2, 2])
    )


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(n_unique, repeated=""):
        return f"{repeated} {' '.join(f'w{n}' for n in range(n_unique))} {repeated}"

    docs = create_documents_df(
        spark,
        [
            make_text(9),
            make_text(10),
            make_text(39, "a b c d e"),
            make_text(40, "a b c d e"),
        ],
    )

    filtered = quality.filter_by_quality(docs, quality.fit_quality_model(docs, docs))

    assert column(filtered, "doc_id") == [1, 3]


def test_trusted_documents_are_high_quality_non_toxic_and_unique(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = create_df(spark, "doc_id long, quality int, toxic int", rows)

    trusted = quality.select_trusted_documents(
        create_documents_df(spark, ["text"] * 6), labels
    )

    assert sorted(column(trusted, "doc_id")) == [0, 1]
