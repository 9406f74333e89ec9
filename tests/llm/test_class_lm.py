"""Test the class-based language model against reference counts and held-out text."""

import math
import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lendspark.llm import class_lm, exchange, queries
from lendspark.sources.scratch import get_shared_folder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_texts,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, column, collect_records


def tokens(text):
    return [*words(text, lower=True), class_lm.END_TOKEN]


def generate_sentences(seeds):
    """Yield synthetic texts that cycle through three word classes in a fixed order."""
    for rng in map(random.Random, seeds):
        yield " ".join(
            f"{word_class}{rng.randrange(12)}"
            for word_class in ("the", "noun", "verb") * 8
        )


@pytest.mark.parametrize("corpus", ["odd", "sample", "held out only", "empty"])
def test_counts_and_base_scores_match_reference(spark, tmp_path, sample, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1

    rows = {
        "odd": make_edge_case_rows(),
        "sample": list(read_corpus_texts(sample).items()),
        "held out only": [row for row in make_edge_case_rows() if is_held_out(row[0])],
        "empty": [],
    }[corpus]

    scored = collect_records(
        queries.class_lm_scores(spark, write_corpus(tmp_path, rows))
    )

    counts = Counter(
        token for row in rows if not is_held_out(row[0]) for token in tokens(row[1])
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokens(text)
            ),
        }
        for doc_id, text, *_ in rows
    ]
    assert_same_rows([dict(list(row.items())[:6]) for row in scored], expected)
    assert all(-math.inf < row["score"] < 0 and row["perplexity"] > 1 for row in scored)
    if corpus == "sample":
        beats_baseline = [
            row["score"] > row["base_score"] for row in scored if row["held_out"]
        ]
        assert sum(beats_baseline) > 0.9 * len(beats_baseline)


@pytest.mark.parametrize("carried_words", [0, 20, 10_000])
def test_scores_match_reference_regardless_of_task_vocabulary_size(
    spark, carried_words
):
    train_texts = [generate_text(n, 5 * n) for n in range(25)]
    test_texts = [generate_text(-1, 30, "bb"), "ka KA ka", None]
    model = class_lm.fit_class_model(
        create_documents_df(spark, train_texts),
        classes=5,
        rounds=2,
        min_count=3,
        carried_words=carried_words,
    )

    scored_df = class_lm.score_texts(
        create_documents_df(spark, train_texts + test_texts), model
    ).orderBy("doc_id")

    vocabulary = sorted(
        {token for text in train_texts + test_texts for token in tokens(text)}
    )
    class_by_word = dict(
        zip(vocabulary, model.assignment[model.lexicon.units_of(pa.array(vocabulary))])
    )
    class_by_word |= {
        row["word"]: row["class"]
        for row in collect_records(class_lm.get_word_classes(model))
    }

    def get_transitions(text):
        classes = [class_by_word[token] for token in tokens(text)]
        return list(zip([0, *classes], classes))

    counts = Counter(token for text in train_texts for token in tokens(text))
    transition_counts = Counter(
        transition for text in train_texts for transition in get_transitions(text)
    )
    class_counts = Counter(map(class_by_word.get, counts.elements()))
    class_vocab_sizes = Counter(map(class_by_word.get, counts))

    def log_probability(token, prev_class, token_class):
        emission_prob = (
            (counts[token] + 0.5)
            / (class_counts[token_class] + 0.5 * (class_vocab_sizes[token_class] + 1))
            if token_class
            else 1
        )
        return math.log10(
            (transition_counts[prev_class, token_class] + 0.5)
            / (class_counts[prev_class] + 0.5 * 5)
            * emission_prob
        )

    expected = [
        sum(
            log_probability(token, *transition)
            for token, transition in zip(tokens(text), get_transitions(text))
        )
        for text in train_texts + test_texts
    ]
    assert column(scored_df, "score") == pytest.approx(expected)


def test_exchange_recovers_synthetic_word_classes(spark):
    model = class_lm.fit_class_model(
        create_documents_df(spark, list(generate_sentences(range(100)))), 4, rounds=14
    )

    word_classes = collect_records(class_lm.get_word_classes(model))
    pairs = {(row["word"].rstrip("0123456789"), row["class"]) for row in word_classes}
    assert len(pairs) == len({class_id for _, class_id in pairs}) == 4
    sentence = next(generate_sentences([-1]))
    docs_df = create_documents_df(
        spark, [sentence, " ".join(reversed(sentence.split()))]
    )
    forward_perplexity, reversed_perplexity = column(
        class_lm.score_texts(docs_df, model).orderBy("doc_id"), "perplexity"
    )
    assert forward_perplexity < 14 and reversed_perplexity > 1_000


def test_each_frequent_word_is_clustered_by_its_own_contexts(spark):
    # Two classes of synthetic words share a suffix, so only context distinguishes them.
    texts = [
        f"{prefix}< {prefix}{n}ing {prefix}> " * 10
        for prefix in "ab"
        for n in range(7_000)
    ]
    docs_df = create_documents_df(spark, texts)

    models = [
        class_lm.fit_class_model(docs_df, 12, 20, carried_words=n)
        for n in (1 << 18, 100)
    ]

    in_memory_classes, joined_classes = (
        {
            row["word"]: row["class"]
            for row in collect_records(class_lm.get_word_classes(model))
        }
        for model in models
    )
    assert in_memory_classes == joined_classes
    a_classes, b_classes = (
        {joined_classes[f"{prefix}{n}ing"] for n in range(7_000)} for prefix in "ab"
    )
    assert a_classes.isdisjoint(b_classes)
    for model in models:
        assert sorted(column(model.vocabulary, "unit")) == list(range(14_005))
    scores = [
        column(class_lm.score_texts(docs_df, m).orderBy("doc_id"), "score")
        for m in models
    ]
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("carried_words", [20, 10_000])
def test_fitting_leaves_only_the_vocabulary_on_disk(spark, carried_words):
    # The synthetic corpus has 200,000 words but a vocabulary of only 300.
    rng = random.Random(0)
    shared_dir = Path(get_shared_folder(spark))
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(2_000)) for _ in range(100)
    ]
    existing_files = set(shared_dir.rglob("*.parquet"))

    model = class_lm.fit_class_model(
        create_documents_df(spark, texts), 4, 0, carried_words=carried_words
    )

    assert (
        model.train_tokens
        == sum(column(class_lm.get_word_classes(model), "count"))
        == 200_100
    )
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("*.parquet")) - existing_files
        )
        < 30_000
    )


def test_blocks_count_only_flagged_bigrams_without_key_overflow():
    layout = exchange.BlockLayout(units=2**31 - 1, tokens=0)
    stream = np.array([layout.units - 1, 7] * 300 + [5, 9, 0], np.int32)
    bigrams = list(zip(stream.tolist(), np.roll(stream, -1).tolist()))

    blocks = exchange.count_bigram_blocks([(stream, stream != 5)], layout)

    actual = {
        divmod(int(key), layout.units): count
        for _, keys, counts in exchange._decode_blocks(blocks)
        for key, count in zip(keys, counts)
    }
    assert actual == Counter(bigram for bigram in bigrams if bigram[0] != 5)
    assert not list(exchange.count_bigram_blocks([(stream, stream < 0)], layout))


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    stream = rng.integers(9, size=400)
    assignment = rng.integers(4, size=9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (stream, np.roll(stream, -1)), 1)

    def count_transitions(target):
        membership = np.eye(4)[np.where(np.arange(9) == 5, target, assignment)]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[assignment] * (np.arange(9) != 5)[:, None]
    contexts = (
        bigrams[5] @ other_membership,
        bigrams[:, 5] @ other_membership,
        bigrams[5, 5],
    )
    gains = exchange.compute_move_gains(
        count_transitions(assignment[5]), assignment[5], *contexts
    )

    log_likelihoods = np.array(
        [exchange.log_likelihood(count_transitions(target)) for target in range(4)]
    )
    assert gains - gains[0] == pytest.approx(log_likelihoods - log_likelihoods[0])
