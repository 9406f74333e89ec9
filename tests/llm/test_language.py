"""Test language identification using held-out accuracy and reference n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendspark.llm import language, queries
from lendspark.llm.ftrl import FtrlConfig, fit_temperature, softmax
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import collect_by_key, column, collect_records


def generate_labelled_rows(count, n_words=20, start_id=0):
    languages = list(SYLLABLES)
    rows = ((n, languages[n % 3]) for n in range(start_id, start_id + count))
    return [(n, generate_text(n, n_words, lang), lang) for n, lang in rows]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_documents_df(spark, generate_labelled_rows(150))
    )


def test_query_is_accurate_on_held_out_documents(spark, sample):
    predictions_df = queries.language_id(spark, sample)

    rows = collect_records(
        predictions_df.join(queries.read_table(spark, sample, "documents"), "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert (
        len(rows) == 1_000
        and 150 < len(is_correct) < 250
        and np.mean(is_correct) >= 0.98
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path_factory):
    def predict(rows):
        folder = write_corpus(tmp_path_factory.mktemp("corpus"), rows)
        return collect_by_key(queries.language_id(spark, folder), "doc_id")

    baseline = predict(generate_labelled_rows(60))
    held_out_ids = {n for n, row in baseline.items() if row["held_out"]}
    perturbed = predict(
        [
            (r[0], "qq zz", "zz") if r[0] in held_out_ids else r
            for r in generate_labelled_rows(60)
        ]
    )

    assert held_out_ids and all(
        perturbed[n] == baseline[n] for n in baseline.keys() - held_out_ids
    )
    assert {row["lang_pred"] for row in perturbed.values()} == set(SYLLABLES)


def test_features_are_tf_idf_of_character_ngrams_over_all_texts(spark):
    texts = ["Ab, ab!", "abc 12 Éé", "c", "ba ba ba"]
    docs_df = create_documents_df(
        spark, [(n, text, "aa") for n, text in enumerate(texts)]
    )

    fitted_model = language.fit_language_model(docs_df, examples_per_language=1)

    normalized_texts = [re.sub("[^a-zé]+", " ", f" {text.lower()} ") for text in texts]
    ngram_counts = [
        Counter(s[i - n : i] for n in (1, 2, 3) for i in range(n, len(s) + 1))
        for s in normalized_texts
    ]
    doc_freq = Counter(ngram for counts in ngram_counts for ngram in counts)
    for text, counts in zip(texts, ngram_counts):
        idf = [1 + np.log(5 / (1 + doc_freq[ngram])) for ngram in counts]
        tf_idf = (1 + np.log(list(counts.values()))) * idf
        features = fitted_model.features(pa.array(["other", text, ""]))
        actual = features[2][features[0][0] :][: features[0][1]]
        assert sorted(actual) == pytest.approx(
            sorted(tf_idf / np.linalg.norm(tf_idf)), rel=1e-5
        )


def test_prediction_uses_full_text_not_only_prefix(spark, model):
    text = generate_text(0, 30, "bb") + " " + generate_text(1, 30_000, "cc")

    predictions_df = language.identify_language(
        create_documents_df(spark, [text]), model
    )

    assert column(predictions_df, "lang_pred") == ["cc"]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = create_documents_df(
        spark, [None, "", " 12 ?! 😀", "漢字", generate_text(7, 10, "bb")]
    )

    rows = collect_records(language.identify_language(docs_df, model))

    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert (
        rows[3]["lang_pred"] in SYLLABLES
        and rows[3]["score"] < 0.9 < rows[4]["score"] <= 1
    )
    assert column(
        language.filter_by_language_confidence(docs_df, model, 0.9), "doc_id"
    ) == [4]


@pytest.mark.parametrize("lang, predicted", [(None, "und"), ("aa", "aa")])
def test_model_with_at_most_one_language_filters_only_texts_without_letters(
    spark, lang, predicted
):
    docs_df = create_documents_df(
        spark, [(n, text, lang) for n, text, _ in make_edge_case_rows()]
    )

    fitted_model = language.fit_language_model(docs_df)

    actual = column(language.identify_language(docs_df, fitted_model), "lang_pred")
    assert set(actual) == {"und", predicted} and len(actual) == len(
        make_edge_case_rows()
    )
    assert (
        language.filter_by_language_confidence(docs_df, fitted_model).count()
        == len(make_edge_case_rows()) - 5
    )


def test_stronger_l1_penalty_increases_sparsity_and_preserves_accuracy(spark, model):
    sparse_model = language.fit_language_model(
        create_documents_df(spark, generate_labelled_rows(150)),
        optimizer=FtrlConfig(l1=1.0),
    )

    assert np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    rows = collect_records(
        language.identify_language(
            create_documents_df(spark, generate_labelled_rows(60, 5, 1_000)),
            sparse_model,
        )
    )
    assert all(row["lang_pred"] == row["lang"] for row in rows)


def test_confidence_is_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(0)
    rows = [
        (n, text, rng.choice(list(SYLLABLES)) if rng.random() < 0.3 else lang)
        for n, text, lang in generate_labelled_rows(4_000)
    ]

    fitted_model = language.fit_language_model(create_documents_df(spark, rows[:3_000]))

    predictions = collect_records(
        language.identify_language(
            create_documents_df(spark, rows[3_000:]), fitted_model
        )
    )
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in predictions])
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3)) * 5
    labels = (rng.random((20_000, 1)) > softmax(logits / 2.5).cumsum(axis=1)).sum(
        axis=1
    )

    assert fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.05)
