"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The classifier is trained with FTRL and
elastic net regularization on a bounded sample stratified by language, a fifth of which is held out
for temperature scaling. Each prediction uses the full text and is independent of other rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    to_struct_array,
)
from lendspark.llm.frames import (
    aggregate_text_partitions,
    sliced_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from lendspark.llm.ftrl import FtrlConfig, fit_temperature, compute_logits, softmax
from lendspark.sources.scratch import stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
EXAMPLES_PER_PARTITION = 1000
HOLDOUT_MODULUS = 5
MIN_CONFIDENCE = 0.5

_LETTER = r"\p{L}"
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: n-gram buckets seen in training, their IDF and per-language weights."""

    languages: list[str]
    buckets: np.ndarray
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse, L2-normalized, sublinear TF-IDF rows as (sizes, columns, values)."""
        bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        rows, buckets, counts = _count_ngrams(texts)
        in_vocab = bucket_to_column[buckets] >= 0
        rows = rows[in_vocab]
        columns = bucket_to_column[buckets[in_vocab]]
        values = (1 + np.log(counts[in_vocab], dtype=np.float32)) * self.idf[columns]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        return np.bincount(rows, minlength=len(texts)), columns, values

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, or `und` with score 0."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            probs = softmax(
                compute_logits(self.weights, *self.features(texts)) / self.temperature
            )[has_letter]
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(labels),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2500,
    optimizer: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in their text.

    Uses at most `examples_per_language` distinct texts per language, sampled by hash. If no rows
    qualify, returns an empty model that predicts `und` for every text.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text().alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    distinct_counts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    lang_counts = dict(sorted(distinct_counts.collect()))
    if not lang_counts:
        return LanguageModel([], np.zeros(0, int), np.zeros(0))
    model = LanguageModel(list(lang_counts), *_inverse_document_frequencies(labelled))

    sample_size = sum(
        min(count, examples_per_language) for count in lang_counts.values()
    )
    n_partitions = min(-(-sample_size // EXAMPLES_PER_PARTITION), 32)
    examples = stage(
        _build_training_examples(
            _sample_per_language(labelled, lang_counts, examples_per_language),
            model,
            n_partitions,
        )
    )
    is_holdout = F.col("turn") % HOLDOUT_MODULUS == 0
    weights = optimizer.fit(
        examples.where(~is_holdout), n_partitions, len(lang_counts), len(model.buckets)
    )
    temperature = _calibrate_temperature(examples.where(is_holdout), weights)
    return replace(model, weights=weights, temperature=temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability, `score`.

    Null texts and texts without letters get `und` with score 0. Ties go to the language that sorts
    first. Identical texts get identical predictions.
    """
    predict_udf = sliced_udf(lambda: model.predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(sanitized_text()))


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_confidence`. Adds no columns.

    Texts without letters are always dropped. An empty model keeps all other rows.
    """
    docs_with_letters = docs.where(sanitized_text().rlike(_LETTER))
    score_col = temp_column_name()
    if not model.languages:
        return docs_with_letters
    confidence_udf = sliced_udf(
        lambda: lambda texts: model.predict(texts).field("score"), "double"
    )
    scored = docs_with_letters.withColumn(score_col, confidence_udf(sanitized_text()))
    return scored.where(F.col(score_col) >= min_confidence).drop(score_col)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of each text in a slice, returning (rows, buckets, counts).

    Letters are lowercased, and runs of other ASCII characters are collapsed to a single space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    lengths = pc.utf8_length(padded).to_numpy()
    codepoints = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    is_separator = (codepoints < ord("a")) | (
        (codepoints > ord("z")) & (codepoints < 128)
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[sizes_to_offsets(lengths)[:-1]] = True
    codepoints = np.where(is_separator, np.uint32(_SPACE), codepoints)[keep_mask]
    # Slices are small enough to pack the row index and the bucket into one 32-bit key.
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, lengths)[
        keep_mask
    ]

    keys = []
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codepoints[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_text = rows[: len(hashes)] == rows[offset:]
        keys.append((rows[offset:] | (hashes >> (32 - BUCKET_BITS)))[within_text])
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts].astype(np.int64)
    return (
        unique_keys >> BUCKET_BITS,
        unique_keys % (1 << BUCKET_BITS),
        np.diff(starts, append=len(keys)),
    )


def _inverse_document_frequencies(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in the corpus and their smoothed IDF."""

    def count_doc_freqs(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for texts in slices:
            counts += np.bincount(_count_ngrams(texts)[1], minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = aggregate_text_partitions(
        docs, count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("bucket")
    )
    doc_freqs = totals["texts"].to_numpy()
    # Every text is padded with a space, so the maximum document frequency is the number of texts.
    idf = 1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))
    return totals["bucket"].to_numpy(), idf.astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the `quota` distinct texts with the lowest hashes per language, ranked in `turn`.

    The scan pre-filters to slightly more than the quota to avoid shuffling every row of a language.
    """
    label = (
        (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    uniform_hash = (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    fractions = F.lit(
        [(quota + 5 * quota**0.5) / count for count in lang_counts.values()]
    )
    candidates = labelled.select(label, uniform_hash, "text").where(
        F.col("draw") <= fractions[F.col("label")]
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return candidates.distinct().withColumn("turn", rank).where(F.col("turn") <= quota)


def _build_training_examples(
    sample: DataFrame, model: LanguageModel, n_partitions: int
) -> DataFrame:
    def vectorise(texts: pa.Array) -> pa.StructArray:
        sizes, columns, values = model.features(texts)
        return to_struct_array(
            columns=to_list_array(sizes, columns), values=to_list_array(sizes, values)
        )

    partition_id = (F.floor(F.col("turn") / HOLDOUT_MODULUS) % n_partitions).cast("int")
    partitioned = sample.withColumn("part", partition_id).repartitionById(
        n_partitions, "part"
    )
    features_udf = sliced_udf(
        lambda: vectorise, "columns array<int>, values array<float>"
    )
    return with_struct_fields(partitioned, features_udf("text")).drop("text", "draw")


def _calibrate_temperature(holdout: DataFrame, weights: np.ndarray) -> float:
    @F.arrow_udf("array<double>")
    def logits_udf(columns: pa.Array, values: pa.Array) -> pa.Array:
        logits = compute_logits(
            weights, *flatten_list_array(columns), flatten_list_array(values)[1]
        )
        return to_list_array(np.full(len(logits), len(weights)), logits.ravel())

    scored = holdout.select(
        "label", logits_udf("columns", "values").alias("scores")
    ).toArrow()
    if not scored:
        return 1.0
    logits = flatten_list_array(scored["scores"])[1].reshape(len(scored), -1)
    return fit_temperature(logits, scored["label"].to_numpy())
