"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Both factors use add-half smoothing, and each class reserves probability mass for unknown words.
Classes are learned by exchange clustering. Every frequent word is its own clustering unit, with no
cap on their number. Less frequent words have too little context for that, so they share units by
suffix. Emission probabilities always use each word's exact count. The counts and units of the most
frequent words are shipped to tasks in a lexicon; all other words (the rare words) are looked up
through a join with the full vocabulary.

Tokenization splits on ASCII whitespace, lowercases A-Z, and appends one end-of-text token.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    to_struct_array,
)
from lendspark.llm.exchange import (
    BLOCK_SCHEMA,
    BlockLayout,
    count_bigram_blocks,
    cluster_units,
    build_context_table,
)
from lendspark.llm.frames import (
    release_memory,
    aggregate_text_partitions,
    stage_and_clean_shuffles,
    settled,
    sliced_udf,
    sanitized_text,
)
from lendspark.llm.text import TextBytes

SMOOTHING_PRIOR = 0.5
# Words are lowercased, so the end-of-text token cannot collide with one.
END_TOKEN = "END"
SUFFIX_BUCKETS = 4096
SUFFIX_BYTES = 3
MAX_LEXICON_WORD_LENGTH = 64
SLICE_BYTES = 1 << 21
JOIN_PASSES = 2

_RARE_TOKENS_SCHEMA = "rare array<struct<at: int, word: string>>"


@dataclass(frozen=True)
class Lexicon:
    """In-memory lookup table of words with their counts and units, shipped to each task.

    `own_units` is the number of words with a dedicated unit, including those outside the lexicon.
    """

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    own_units: int

    def units_of(
        self, words: pa.Array, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up each distinct word's unit, falling back to its suffix unit if it is missing."""
        indices = lookup_indices(words, self.words) if indices is None else indices
        return np.where(
            indices >= 0, self.units[indices], self.own_units + _endings(words)
        )


@dataclass(frozen=True)
class ClassModel:
    """Fitted vocabulary (`word`, `count`, dedicated `unit`), unit-to-class map and class counts."""

    vocabulary: DataFrame
    lexicon: Lexicon
    assignment: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.transitions.sum())


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    rounds: int = 10,
    min_count: int = 10,
    carried_words: int = 1 << 18,
) -> ClassModel:
    """Count all words and bigrams in the corpus and cluster the words into classes.

    Words that occur at least `min_count` times get a dedicated unit. Up to `carried_words` words
    are shipped to tasks to skip the join; this does not affect the result. Null texts are treated
    as empty and yield one end-of-text token. An empty corpus makes every class equally likely.
    """
    if classes < 2:
        raise ValueError(f"classes must be at least 2, not {classes}")

    def count_words(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in slices:
            words, token_ids, _ = _tokenize(texts)
            yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})

    partial_counts = aggregate_text_partitions(
        docs, count_words, "word string, count long", SLICE_BYTES
    )
    word_counts = stage_and_clean_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary, num_word_units = _assign_units(word_counts, min_count)
    lexicon = _collect_lexicon(vocabulary, carried_words, num_word_units)
    layout = BlockLayout(
        num_word_units + SUFFIX_BUCKETS, word_counts.agg(F.sum("count")).first()[0] or 0
    )

    with _count_rare_bigrams(docs, vocabulary, lexicon, layout) as rare_blocks:
        partial_counts = _count_lexicon_bigrams(docs, lexicon, layout).union(
            rare_blocks
        )
        with settled(build_context_table(partial_counts, layout)) as contexts:
            assignment, transitions = cluster_units(contexts, layout, classes, rounds)

    sizes = (
        _assign_word_classes(vocabulary, lexicon, assignment)
        .groupBy("class")
        .count()
        .toArrow()
    )
    class_words = np.bincount(
        sizes["class"].to_numpy(), sizes["count"].to_numpy(), classes
    )
    return ClassModel(vocabulary, lexicon, assignment, transitions, class_words)


def get_word_classes(model: ClassModel) -> DataFrame:
    """Return every training `word` with its `count` and `class`."""
    return _assign_word_classes(model.vocabulary, model.lexicon, model.assignment)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every input row, including null or duplicate IDs. Null texts are treated as empty.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the log10
    probability of the whole text), its `perplexity`, and the baseline `unigram_score` (the log10
    probability under a unigram model with add-half smoothing).
    """
    lexicon = model.lexicon
    assignment = model.assignment
    smoothed = model.transitions + SMOOTHING_PRIOR
    # Class 0 contains only the end-of-text token, so it reserves no mass for unknown words.
    class_vocab_sizes = np.concatenate([[1], model.class_words[1:] + 1])
    class_totals = model.transitions.sum(axis=0) + SMOOTHING_PRIOR * class_vocab_sizes
    # Log probability of a transition emitting an unknown word. Known words add a count-based gain.
    log_probs = np.log10(
        smoothed
        / smoothed.sum(axis=1, keepdims=True)
        * (SMOOTHING_PRIOR / class_totals)
    )

    def compute_text_stats(texts: pa.Array) -> pa.StructArray:
        words, token_ids, row_ids = _tokenize(texts)
        lexicon_indices = lookup_indices(words, lexicon.words)
        counts = np.where(lexicon_indices >= 0, lexicon.counts[lexicon_indices], 0)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_ids, values, len(texts))

        return to_struct_array(
            n_tokens=np.bincount(row_ids),
            n_known=sum_per_text((counts > 0)[token_ids]).astype(np.int64),
            gain=sum_per_text(np.log10(1 + counts / SMOOTHING_PRIOR)[token_ids]),
            classes=_serialize_per_text(
                assignment[lexicon.units_of(words, lexicon_indices)][token_ids], row_ids
            ),
            rare=_extract_rare_tokens(words, token_ids, row_ids, lexicon_indices),
        )

    @F.arrow_udf("double")
    def sum_log_probs(classes: pa.Array, overrides: pa.Array) -> pa.Array:
        class_ids = _deserialize_with_overrides(
            classes, overrides, assignment.dtype, assignment
        )
        sizes = pc.binary_length(classes).to_numpy() // class_ids.itemsize
        return pa.array(
            np.add.reduceat(
                log_probs[np.roll(class_ids, 1), class_ids],
                sizes_to_offsets(sizes)[:-1],
            )
        )

    stats_schema = f"n_tokens long, n_known long, gain double, classes binary, {_RARE_TOKENS_SCHEMA}"
    stats = sliced_udf(lambda: compute_text_stats, stats_schema, SLICE_BYTES)(
        sanitized_text()
    ).alias("sums")
    row_id = F.monotonically_increasing_id().alias("row")
    text_stats = stage_and_clean_shuffles(
        docs.select("doc_id", stats).select(row_id, "doc_id", "sums.*")
    )

    # Rare words were scored as unknown above. The join corrects for those in the vocabulary.
    rare_gains = _compute_rare_word_gains(text_stats, model.vocabulary)

    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    score = gain + F.col("steps")
    transition_score = sum_log_probs.asNondeterministic()("classes", "amendments")
    unknown_log_prob = math.log10(
        SMOOTHING_PRIOR
        / (model.train_tokens + SMOOTHING_PRIOR * (model.class_words.sum() + 1))
    )
    joined = text_stats.join(rare_gains, "row", "left").withColumn(
        "steps", transition_score
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        (gain + F.col("n_tokens") * unknown_log_prob).alias("unigram_score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, plus each token's dictionary index and source row index."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_parent_indices().to_numpy(),
    )


def _endings(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix to a bucket index below `SUFFIX_BUCKETS`."""
    text = TextBytes(words)
    ends = text.offsets[1:] - 1
    suffix_hashes = text.spans(
        np.maximum(ends - SUFFIX_BYTES, text.offsets[:-1]), ends
    ).hashes
    return (suffix_hashes % np.uint64(SUFFIX_BUCKETS)).astype(np.int64)


def _resolve_units(words: pa.Array, units: pa.Array, num_word_units: int) -> np.ndarray:
    word_units = units.fill_null(-1).to_numpy()
    return np.where(word_units >= 0, word_units, num_word_units + _endings(words))


def _assign_units(word_counts: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Return the words with their dedicated `unit` (null if none), and the number of such units.

    The end-of-text token is unit 0, followed by words seen at least `min_count` times in
    descending count order.
    """
    is_end = F.col("word") == END_TOKEN
    is_frequent = (F.col("count") >= min_count) & ~is_end
    sorted_words = word_counts.where(is_frequent).orderBy(F.desc("count"), "word")
    id_columns = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sorted_words = stage_and_clean_shuffles(sorted_words.withColumns(id_columns))

    # Row IDs are consecutive within a partition, so each partition only needs an offset.
    partitions = sorted(
        sorted_words.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1]["part"] + 1 if partitions else 1)
    num_word_units = 1
    for partition_id, first_row_id, row_count in partitions:
        offsets[partition_id] = num_word_units - first_row_id
        num_word_units += row_count
    unit = (F.col("row") + F.lit(offsets)[F.col("part")]).cast("int").alias("unit")
    remaining_words = word_counts.where(~is_frequent).withColumn(
        "unit", F.when(is_end, 0)
    )
    return (
        sorted_words.select("word", "count", unit).union(remaining_words),
        num_word_units,
    )


def _collect_lexicon(
    vocabulary: DataFrame, max_words: int, num_word_units: int
) -> Lexicon:
    """Collect frequent words, using the lowest count threshold that keeps at most `max_words`."""
    short_words = vocabulary.where(F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    # Safe to collect: n tokens have fewer than sqrt(2n) distinct word counts.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    is_selected = (F.col("count") > int(excluded_counts.max(initial=0))) | (
        F.col("word") == END_TOKEN
    )

    table = short_words.where(is_selected).toArrow()
    if not len(table):
        table = pa.table({"word": [END_TOKEN], "count": [0], "unit": [0]})
    words = table["word"].cast(pa.string()).combine_chunks()
    units = _resolve_units(
        words, table["unit"].combine_chunks(), num_word_units
    ).astype(np.int32)
    return Lexicon(words, table["count"].to_numpy(), units, num_word_units)


def _count_lexicon_bigrams(
    docs: DataFrame, lexicon: Lexicon, layout: BlockLayout
) -> DataFrame:
    """Return count blocks for bigrams with both words in the lexicon, computed without a join."""

    def encode_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, token_ids, _ = _tokenize(texts)
        lexicon_indices = lookup_indices(words, lexicon.words)
        in_lexicon = (lexicon_indices >= 0)[token_ids]
        return lexicon.units[lexicon_indices][token_ids], in_lexicon & np.roll(
            in_lexicon, -1
        )

    def count_bigrams(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        return count_bigram_blocks(map(encode_units, slices), layout)

    return aggregate_text_partitions(docs, count_bigrams, BLOCK_SCHEMA, SLICE_BYTES)


@contextmanager
def _count_rare_bigrams(
    docs: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, layout: BlockLayout
) -> Iterator[DataFrame]:
    """Yield count blocks for bigrams containing a rare word, resolving its unit through a join.

    Only an excerpt of each text is staged for the join: its rare words, their neighbors and the
    end-of-text token. Rare words' units are bitwise inverted to distinguish them from neighbors.
    """

    def encode_excerpts(texts: pa.Array) -> pa.StructArray:
        words, token_ids, row_ids = _tokenize(texts)
        lexicon_indices = lookup_indices(words, lexicon.words)
        units = lexicon.units_of(words, lexicon_indices).astype(np.int32)
        units = np.where(lexicon_indices < 0, ~units, units)[token_ids]
        in_excerpt = (units <= 0) | np.roll(units < 0, 1) | np.roll(units < 0, -1)
        rare_tokens = _extract_rare_tokens(
            words, token_ids[in_excerpt], row_ids[in_excerpt], lexicon_indices
        )
        return to_struct_array(
            units=_serialize_per_text(units[in_excerpt], row_ids[in_excerpt]),
            rare=rare_tokens,
        )

    def decode_excerpts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        units = _deserialize_with_overrides(*batch.columns, np.dtype(np.int32))
        is_rare = units < 0
        return np.where(is_rare, ~units, units), is_rare | np.roll(is_rare, -1)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        return count_bigram_blocks(map(decode_excerpts, batches), layout)

    encoded = sliced_udf(
        lambda: encode_excerpts, f"units binary, {_RARE_TOKENS_SCHEMA}", SLICE_BYTES
    )(sanitized_text())
    row_id = F.monotonically_increasing_id().alias("row")
    excerpts = (
        docs.select(encoded.alias("coded"))
        .select(row_id, "coded.*")
        .where(F.size("rare") > 0)
    )
    word_units = vocabulary.where(F.col("unit").isNotNull()).withColumn(
        "unit", F.bitwise_not("unit")
    )
    with ExitStack() as stack:
        with settled(excerpts) as staged_excerpts:
            matches = (
                staged_excerpts.select("row", F.inline("rare"))
                .join(word_units, "word")
                .repartition("row")
            )
            with settled(matches.groupBy("row").agg(_unit_overrides())) as overrides:
                joined = staged_excerpts.join(overrides, "row", "left").select(
                    "units", "amendments"
                )
                blocks = stack.enter_context(
                    settled(joined.mapInArrow(count_bigrams, BLOCK_SCHEMA))
                )
        yield blocks


def _serialize_per_text(values: np.ndarray, row_ids: np.ndarray) -> pa.Array:
    """Serialize per-token values into one binary value per text."""
    offsets = (sizes_to_offsets(np.bincount(row_ids)) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _extract_rare_tokens(
    words: pa.Array,
    token_ids: np.ndarray,
    row_ids: np.ndarray,
    lexicon_indices: np.ndarray,
) -> pa.ListArray:
    """Return, for each text, every `word` missing from the lexicon and its position (`at`)."""
    positions = np.flatnonzero((lexicon_indices < 0)[token_ids])
    starts = sizes_to_offsets(np.bincount(row_ids))[:-1]
    tokens = to_struct_array(
        at=(positions - starts[row_ids[positions]]).astype(np.int32),
        word=words.take(token_ids[positions]),
    )
    return to_list_array(np.bincount(row_ids[positions], minlength=len(starts)), tokens)


def _compute_rare_word_gains(text_stats: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the count, score gain and unit overrides of in-vocabulary rare tokens per `row`.

    The join shuffles one row per rare token, which uses more disk than any other step. It therefore
    runs in multiple passes, and each pass's shuffle files are cleaned up before the next starts.
    """
    rare_gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING_PRIOR)).alias("rare_gain")

    def run_join_pass(pass_index: int) -> DataFrame:
        tokens = text_stats.where(F.col("row") % JOIN_PASSES == pass_index).select(
            "row", F.inline("rare")
        )
        matches = tokens.join(vocabulary, "word").repartition("row").groupBy("row")
        return stage_and_clean_shuffles(
            matches.agg(F.count("*").alias("n_found"), rare_gain, _unit_overrides())
        )

    return reduce(DataFrame.union, map(run_join_pass, range(JOIN_PASSES)))


def _unit_overrides() -> Column:
    """Aggregate the position and unit of each rare token that has a dedicated unit."""
    override = F.when(F.col("unit").isNotNull(), F.struct("at", "unit"))
    return F.collect_list(override).alias("amendments")


def _deserialize_with_overrides(
    serialized: pa.Array,
    overrides: pa.Array,
    dtype: np.dtype,
    unit_map: np.ndarray | None = None,
) -> np.ndarray:
    """Invert `_serialize_per_text` and apply unit overrides, mapped through `unit_map` if given."""
    values = np.frombuffer(bytearray().join(serialized.to_pylist()), dtype)
    starts = sizes_to_offsets(
        pc.binary_length(serialized).to_numpy() // dtype.itemsize
    )[:-1]
    starts = np.repeat(starts, overrides.value_lengths().fill_null(0).to_numpy())
    positions, units = (field.to_numpy() for field in overrides.flatten().flatten())
    values[starts + positions] = units if unit_map is None else unit_map[units]
    return values


def _assign_word_classes(
    vocabulary: DataFrame, lexicon: Lexicon, assignment: np.ndarray
) -> DataFrame:
    num_word_units = lexicon.own_units

    @F.arrow_udf("long")
    def lookup_classes(words: pa.Array, units: pa.Array) -> pa.Array:
        return pa.array(
            assignment[_resolve_units(words, units, num_word_units)], pa.int64()
        )

    return vocabulary.select(
        "word", "count", lookup_classes("word", "unit").alias("class")
    )
