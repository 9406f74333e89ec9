"""Quality filtering based on text statistics and a likelihood ratio of hashed n-grams.

The ratio follows the importance weights of Xie et al. (2023). Two multinomials are fitted over
hashed word unigrams and bigrams, one on trusted documents and one on the whole raw corpus. Each
text is scored by the mean log ratio of its n-grams, which normalises for length, and the score is
compared with a fixed threshold.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.arrays import take_first_per_run, mix64, to_struct_array
from lendspark.llm.frames import (
    broadcast_if_small,
    aggregate_row_partitions,
    stage_and_clean_shuffles,
    sliced_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from lendspark.llm.text import WORD_BYTE_CLASSES, TextBytes, Tokens, shingle_sets
from lendspark.operators.relational import lookup_join

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A text fails if its n-grams average over 20% less likely in trusted text than in the corpus.
MIN_LOG_RATIO = float(np.log(0.8))
# Fixed-point scale for per-text weights. Integer sums are exact in any aggregation order.
TEXT_WEIGHT = 1 << 16
SHINGLE_WORDS = 5
NUM_MIN_HASHES = 7

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Tokenize punctuation runs separately, so noise is detected regardless of the adjacent word.
_WORD_AND_PUNCTUATION_CLASSES = WORD_BYTE_CLASSES + np.isin(
    np.arange(256), list(string.punctuation.encode())
)


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to raw probability for each hash bucket."""

    log_ratios: np.ndarray


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a label with `quality` 1 and no `toxic` flag."""
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def fit_quality_model(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    num_buckets: int = 1 << 16,
    prior_count: float = 10.0,
) -> QualityModel:
    """Fit the model from n-gram counts. Only `num_buckets` pairs of sums are collected.

    Each bucket's trusted count is divided by the count expected from the raw corpus, with
    `prior_count` added to both for smoothing. Sparse buckets therefore get a log ratio near 0, and
    all log ratios are 0 if either input has no text.

    A text with n exact or near duplicates in the raw corpus has weight 1/n in both inputs.
    Otherwise a heavily duplicated clean text would lower the scores of its own n-grams, and every
    copy would be rejected.
    """
    duplicate_counts = broadcast_if_small(
        stage_and_clean_shuffles(count_near_duplicates(raw_df))
    )
    weight = F.ceil(TEXT_WEIGHT / F.coalesce("count", F.lit(1))).alias("weight")

    def sum_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_buckets, np.int64)
        for batch in batches:
            bucket_ids, rows = _ngram_buckets(TextBytes(batch["text"]), num_buckets)
            sums += np.bincount(
                bucket_ids, batch["weight"].to_numpy()[rows], num_buckets
            ).astype(np.int64)
        nonzero_buckets = np.flatnonzero(sums)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "weight": sums[nonzero_buckets]}
        )

    def count_by_bucket(docs: DataFrame) -> np.ndarray:
        texts = docs.select(sanitized_text().alias("text"), _text_hash())
        weighted_df = texts.join(duplicate_counts, "text_hash", "left").select(
            "text", weight
        )
        partial_sums = aggregate_row_partitions(
            weighted_df, sum_partition_weights, "bucket long, weight long"
        )
        total = (F.sum("weight") / TEXT_WEIGHT).alias("count")
        sums = partial_sums.groupBy("bucket").agg(total).toArrow()
        return np.bincount(
            sums["bucket"].to_numpy(), sums["count"].to_numpy(), num_buckets
        )

    raw_counts = count_by_bucket(raw_df)
    trusted_counts = count_by_bucket(trusted_df)
    expected = (
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else trusted_counts
    )
    return QualityModel(
        np.log((trusted_counts + prior_count) / (expected + prior_count))
    )


def count_near_duplicates(docs: DataFrame) -> DataFrame:
    """Estimate the `count` of exact and near-duplicate rows for each duplicated `text_hash`.

    Each text is represented by a bottom-k MinHash sketch of its shingles. Its count is the median,
    over those shingles, of the number of rows whose sketch contains the shingle, so small edits
    and insertions rarely affect it. Texts with no duplicates or no words are omitted.
    """

    def compute_min_hashes(texts: pa.Array) -> pa.ListArray:
        sizes, shingles = shingle_sets(texts, SHINGLE_WORDS)
        return take_first_per_run(sizes, shingles.view(np.int64), NUM_MIN_HASHES)

    min_hashes = sliced_udf(lambda: compute_min_hashes, "array<long>")(
        sanitized_text()
    ).alias("minima")
    sketches = stage_and_clean_shuffles(
        docs.select(_text_hash(), min_hashes).groupBy("text_hash", "minima").count()
    )
    shingle = F.explode("minima").alias("shingle")
    median_index = F.floor(F.size("minima") / 2)
    shingle_counts = (
        sketches.select(shingle, "count")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    text_shingles = sketches.select(
        "text_hash", median_index.cast("int").alias("middle"), shingle
    )
    shared_shingles = lookup_join(
        text_shingles, shingle_counts.where("count > 1"), "shingle", "inner"
    )
    median = F.get(F.sort_array(F.collect_list("count"), asc=False), "middle").alias(
        "count"
    )
    return (
        shared_shingles.groupBy("text_hash", "middle")
        .agg(median)
        .drop("middle")
        .dropna()
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and a pass flag for each full text. Words split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in five-word windows that occur more than once.
    - `base_failed`: fewer than ten words, or more than 20% of them repeated.
    - `log_ratio`: the mean log ratio of the text's n-grams, or 0 if it has none.
    - `kept`: not `base_failed`, and `log_ratio` at or above `min_log_ratio`.

    Null text is treated as empty: all metrics are 0 and it fails. Identical texts get identical
    results.
    """
    return with_struct_fields(docs, _evaluate_text(model, min_log_ratio))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, without adding columns."""
    result_col = temp_column_name()
    evaluated_df = docs.withColumn(result_col, _evaluate_text(model, min_log_ratio))
    return evaluated_df.where(F.col(result_col)["kept"]).drop(result_col)


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text()).alias("text_hash")


def _evaluate_text(model: QualityModel, min_log_ratio: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        def sum_per_text(
            rows: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(rows, weights, len(texts))

        text_bytes = TextBytes(texts)
        words = text_bytes.tokens()
        word_mask = WORD_BYTE_CLASSES.take(text_bytes.data)
        n_whitespace = np.diff(text_bytes.offsets) - 1 - text_bytes.count(word_mask)
        n_words = sum_per_text(words.rows)
        n_repeated = sum_per_text(_repeated_word_rows(words))
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        bucket_ids, rows = _ngram_buckets(text_bytes, len(model.log_ratios))
        log_ratio = sum_per_text(rows, model.log_ratios[bucket_ids]) / np.maximum(
            sum_per_text(rows), 1
        )
        return to_struct_array(
            n_words=n_words,
            word_chars=pc.utf8_length(texts).to_numpy() - n_whitespace,
            n_symbols=text_bytes.count(_SYMBOLS.take(text_bytes.data)),
            n_dup_lines=sum_per_text(_repeated_line_rows(text_bytes, word_mask)),
            n_repeat_words=n_repeated,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= min_log_ratio),
            log_ratio=log_ratio,
        )

    result_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, log_ratio double"
    )
    return sliced_udf(lambda: evaluate_batch, result_schema)(sanitized_text())


def _ngram_buckets(
    text_bytes: TextBytes, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram."""
    unigrams = text_bytes.tokens(_WORD_AND_PUNCTUATION_CLASSES)
    bigrams, _ = unigrams.ngrams(2)
    bucket_ids = np.concatenate([unigrams.hashes, bigrams.hashes]) % np.uint64(
        num_buckets
    )
    return bucket_ids.astype(np.int64), np.concatenate([unigrams.rows, bigrams.rows])


def _find_repeated_token_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of identical tokens in the same text that are adjacent after sorting."""
    keys = tokens.hashes + mix64(tokens.rows.astype(np.uint64))
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]


def _repeated_line_rows(text_bytes: TextBytes, word_mask: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(text_bytes.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.maximum.reduceat(word_mask, starts) > 0
    lines = text_bytes.spans(starts[has_words], ends[has_words])
    return lines.rows[_find_repeated_token_pairs(lines)[1]]


def _repeated_word_rows(words: Tokens) -> np.ndarray:
    windows, starts = words.ngrams(REPEAT_WINDOW)
    repeated_starts = starts[np.concatenate(_find_repeated_token_pairs(windows))]
    is_repeated = np.zeros(len(words.rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return words.rows[is_repeated]
