"""Licence scanning using MinHash LSH and exact containment checks. Runs entirely in the JVM.

Texts are split into overlapping windows of word shingles, and templates into chunks of the same
size. Templates that share a MinHash band with a window become candidates. Each candidate is then
verified by counting exactly how many of its shingles occur in the passage around the window.
Hashing, retrieval and verification run in the scan stage; only matches are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.frames import join_document_results, document_key, sanitized_text
from lendspark.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)

# Cap the index size: it is broadcast, and every row includes its template's text.
MAX_INDEX_BYTES = 256 << 20


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold, maximum false-negative probability, and shingling and LSH parameters."""

    containment: float = 0.8
    miss_probability: float = 1e-4
    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    band_rows: int = 1

    def __post_init__(self):
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )
        if not 0 < self.stride < self.window:
            raise ValueError(
                "windows must overlap: stride must be positive and below window"
            )

    @property
    def band_collision(self) -> float:
        """Lower bound on the probability that one band retrieves a template present in the text.

        Some template chunk of k shingles must meet the containment threshold. Each shingle it
        shares with the text is the minimum hash of both the chunk and that shingle's window with
        probability at least 1 / (k + window - 1), and these events are mutually exclusive.
        """
        return min(
            math.ceil(self.containment * k) / (k + self.window - 1) ** self.band_rows
            for k in range(1, self.window + 1)
        )

    @property
    def bands(self) -> int:
        """Minimum number of bands that keeps the false-negative rate below `miss_probability`."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-self.band_collision)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add the licences detected in each document's full text, ignoring case and punctuation.

    - `license_matches`: the best passage for each matched template (the earliest on ties), with
      `template` (its index in `templates`), `license`, `terms`, `family`, `containment`, and
      `first_word` and `last_word`, the zero-based word positions that enclose the notice.
    - `licenses`: the sorted, distinct licences, excluding matches superseded by a better
      overlapping match in the same family, e.g. when two licence versions differ by one word.
    - `license_terms`: the most restrictive category among those, or null if there are none.

    Null and empty texts get empty arrays. Duplicate rows get identical results.
    """
    matches = _find_matches(docs, templates, settings)
    sort_key = F.struct(
        "containment", (-F.col("first_word")).alias("earliest"), "last_word"
    )
    best_matches = matches.groupBy("document", "template").agg(
        F.max(sort_key).alias("best")
    )
    metadata_cols = [
        F.lit([getattr(template, name) for template in templates])[F.col("template")]
        .cast("string")
        .alias(name)
        for name in ("license", "terms", "family")
    ]
    match = F.struct(
        "template",
        *metadata_cols,
        "best.containment",
        (-F.col("best.earliest")).alias("first_word"),
        "best.last_word",
    )
    sorted_matches = F.array_sort(F.collect_list(match)).alias("license_matches")
    scanned = join_document_results(
        docs, best_matches.groupBy("document").agg(sorted_matches), "license_matches"
    )

    all_matches = F.col("license_matches")
    resolved_matches = F.filter(
        all_matches,
        lambda candidate: ~F.exists(
            all_matches, lambda other: _supersedes(other, candidate)
        ),
    )
    categories = F.filter(
        F.lit(list(LICENSE_CATEGORIES)),
        lambda category: F.array_contains(resolved_matches["terms"], category),
    )
    return scanned.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(resolved_matches["license"])),
            "license_terms": F.try_element_at(categories, F.lit(-1)),
        }
    )


def _supersedes(match: Column, other: Column) -> Column:
    overlaps = (match["first_word"] <= other["last_word"]) & (
        other["first_word"] <= match["last_word"]
    )
    same_family = (match["family"] == other["family"]).eqNullSafe(True)
    return overlaps & same_family & (match["containment"] > other["containment"])


def _find_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Return verified matches, with one row per document, template and text segment."""
    shingle_size = settings.shingle_words
    tokenized = docs.select(
        document_key().alias("document"), _words(sanitized_text()).alias("words")
    )
    windows = _band_keys(tokenized, settings, settings.stride)
    candidates = windows.join(
        F.broadcast(_build_template_index(docs.sparkSession, templates, settings)),
        "band_key",
    )

    # Group candidates into segments (`stretch`) of `span` words. Any notice that overlaps a window
    # in a segment lies within one span on either side of that segment.
    span = F.col("span")
    candidates = candidates.withColumn(
        "stretch", F.floor(F.col("start") / span).cast("int")
    )
    passage_start = F.greatest((F.col("stretch") - 1) * span, F.lit(0))
    passage_end = F.least((F.col("stretch") + 2) * span, F.size("words"))
    passage = F.array_join(
        F.slice("words", passage_start + 1, passage_end - passage_start), " "
    )
    shared_shingles = F.array_intersect(
        _shingles(F.col("wording"), shingle_size), _shingles(passage, shingle_size)
    )

    # All candidates in a segment share the same passage, and `F.first` evaluates it only once.
    verified = candidates.groupBy("document", "template", "stretch").agg(
        F.first(F.size(shared_shingles) / F.col("n_shingles")).alias("containment"),
        F.first(passage_start).alias("first_word"),
        F.first(passage_end - 1).alias("last_word"),
    )
    return verified.where(F.col("containment") >= settings.containment)


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Build the LSH index of band keys for every chunk of every template."""
    texts = [template.text for template in templates]
    if not texts or any(len(text.split()) < settings.shingle_words for text in texts):
        raise ValueError(
            f"templates are needed, of at least {settings.shingle_words} words each"
        )
    max_chunks = [len(text) // (2 * settings.window) + 1 for text in texts]
    if (
        settings.bands * sum(n * len(text) for n, text in zip(max_chunks, texts))
        > MAX_INDEX_BYTES
    ):
        raise ValueError(
            "the templates are too large to broadcast; give their key clauses instead"
        )

    templates_df = spark.range(1, numPartitions=1).select(F.posexplode(F.lit(texts)))
    tokenized = templates_df.select(
        F.col("pos").alias("template"), _words(F.col("col")).alias("words")
    )
    normalized_text = F.array_join("words", " ")
    shingles = _shingles(normalized_text, settings.shingle_words)
    # The span covers the template, as many inserted words as may be missing, and one window.
    span = F.ceil(F.size("words") * (2 - settings.containment)) + settings.window
    return (
        _band_keys(tokenized, settings, settings.window)
        .select(
            "band_key",
            "template",
            normalized_text.alias("wording"),
            span.cast("int").alias("span"),
            F.size(F.array_distinct(shingles)).alias("n_shingles"),
        )
        .distinct()
    )


def _band_keys(tokenized: DataFrame, settings: ScanSettings, stride: int) -> DataFrame:
    """Return one row per window and band of `words`, with the window's `start` and `band_key`.

    Windows and bands are exploded into rows rather than kept in arrays so that codegen produces two
    nested loops. The last window of a text is padded with its last shingle.
    """
    last_start = F.size("words") - settings.shingle_words
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    shingles = {}
    for offset in range(settings.window):
        position = F.least(F.col("start") + offset, last_start)
        words = [F.get("words", position + i) for i in range(settings.shingle_words)]
        shingles[f"shingle_{offset}"] = F.xxhash64(*words)

    seeds = F.array(*[F.xxhash64(F.lit(band)) for band in range(settings.bands)])
    minhashes = [
        F.least(*[F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingles])
        for seed in (F.col("seed").bitwiseXOR(row) for row in range(settings.band_rows))
    ]
    windows = tokenized.withColumn("start", F.explode(starts)).withColumns(shingles)
    banded = windows.withColumn("seed", F.explode(seeds))
    return banded.withColumn("band_key", F.xxhash64(*minhashes)).drop("seed", *shingles)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(text: Column, size: int) -> Column:
    """Extract all shingles of `size` words. Words in `text` must be separated by single spaces."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?<!\S)(?=(\S+(?: \S+){{{size - 1}}}))"), 1
    )
