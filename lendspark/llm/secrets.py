"""Secret scanning that links the parts of multipart credentials. Runs entirely in the JVM.

Strong candidates are always reported. Weak ones, such as a user name, a host or a random-looking
token, are sensitive only in context. Every candidate is therefore assigned a role, and secrets are
linked to the identifiers and endpoints in the same scope: a paragraph or an `[ini]` section. A weak
candidate is reported only if it has such a link, regardless of distance. An interval join lists
the nearby linked candidates in `partners`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.frames import (
    join_document_results,
    document_key,
    temp_column_name,
    sanitized_text,
)
from lendspark.sources.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


class Detector(NamedTuple):
    """Finds the leftmost non-overlapping matches of `pattern` and drops those that fail `check`.

    Every match must contain one of the `clues`, substrings used as a cheap prefilter for the regex.
    A `named` secret includes its key, as in `pwd=...`, so it can link to an overlapping candidate.
    Other secrets cannot, as they may just be a substring of that candidate, such as a URL path.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = False
    clues: tuple[str, ...] = ("",)
    named: bool = False

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches. Only texts containing one of `clues` are searched."""
        return reduce(or_, map(text.contains, self.clues)) & text.rlike(self.pattern)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_VALUE = r"""[^\s"',;<>\[\]]+"""
_NAME_START = "(?i)(?<![a-z])"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        check=f"^[A-Za-z_]+{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{6}}",
        clues=_ASSIGNMENT_OPERATORS,
        named=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    # scheme://user:password@host always contains an identifier, a secret and an endpoint.
    Detector(
        "userinfo",
        SECRET,
        r"""(?<=://)[^\s"'<>/?#@:]*+:[^\s"'<>/?#@]++(?=@)""",
        clues=("://",),
    ),
    Detector(
        "opaque",
        SECRET,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    Detector(
        "passcode",
        SECRET,
        f"{_NAME_START}(?:pwd|pin|pass(?:phrase|code)?|(?:secret|private)_?key){_ASSIGNMENT}{_VALUE}",
        weak=True,
        clues=_ASSIGNMENT_OPERATORS,
        named=True,
    ),
    Detector(
        "account",
        IDENTIFIER,
        f"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:user|client|account|app|key)_?s?id)"
        f"{_ASSIGNMENT}{_VALUE}",
        weak=True,
    ),
    Detector(
        "url", ENDPOINT, f"{_NAME_START}[a-z][a-z0-9+]{{1,15}}://{_VALUE}", weak=True
    ),
    Detector(
        "host",
        ENDPOINT,
        f"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_VALUE}",
        weak=True,
    ),
)

_SCOPE_END = Detector("scope", "scope", r"\n(?=[ \t\r]*\n|\[[\w .-]{1,80}\]\r?\n)")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a `secrets` column with the spans found in each full text, sorted by start and detector.

    A span has `start` and `end` (0-based code points, end exclusive), `kind`, `role`, `weak`, and
    `partners`, the start offsets of linked candidates at most `reach` code points away. Null, empty
    and clean texts get an empty list. Duplicate rows get identical lists.
    """
    span = F.struct("start", "detector", "end", "kind", "role", "weak", "partners")
    sorted_spans = F.transform(
        F.array_sort(F.collect_list(span)), lambda s: s.dropFields("detector")
    )
    findings = (
        _find_reportable_candidates(docs, detectors, reach)
        .groupBy("document")
        .agg(sorted_spans.alias("secrets"))
    )
    return join_document_results(docs, findings, "secrets")


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace every reported span in `text` with `mask`, merging overlapping or adjacent spans.

    No rows are dropped. Texts without findings, including nulls, are unchanged, and those without
    any candidate also skip the shuffle.
    """
    needs_scan = _may_contain_secret(detectors)
    flagged_df = stage(docs.where(needs_scan))

    span_window = Window.partitionBy("document").orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_reportable_candidates(flagged_df, detectors, reach).withColumn(
        "covered_to", prev_max_end
    )
    starts_new_span = F.col("covered_to").isNull() | (
        F.col("start") > F.col("covered_to")
    )
    preceding_gap = _make_span(F.coalesce("covered_to", F.lit(0)), F.col("start"))
    trailing_gap = _make_span(F.max("end"), F.lit(2**31 - 1))
    gaps_col = temp_column_name()
    gaps_df = spans.groupBy("document").agg(
        F.array_append(
            F.array_sort(F.collect_list(F.when(starts_new_span, preceding_gap))),
            trailing_gap,
        ).alias(gaps_col)
    )

    unmasked_parts = F.transform(
        gaps_col, lambda gap: F.substring("text", gap["start"] + 1, gap["length"])
    )
    masked_text = F.when(
        F.size(gaps_col) > 0, F.array_join(unmasked_parts, mask)
    ).otherwise(F.col("text"))
    redacted_df = (
        join_document_results(flagged_df, gaps_df, gaps_col)
        .withColumn("text", masked_text)
        .drop(gaps_col)
    )
    return docs.where(~needs_scan).union(redacted_df)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"), (end - start).cast("int").alias("length")
    )


def _may_contain_secret(detectors: Sequence[Detector]) -> Column:
    """Build a prefilter: a text can have findings only if a strong or `SECRET` detector matches."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    prefilter_detectors = [d for d in detectors if d.role == SECRET or not d.weak]
    return reduce(or_, [d.occurs_in(text) for d in prefilter_detectors], F.lit(False))


def _find_reportable_candidates(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return one row per strong or linked candidate."""
    if reach < 1:
        raise ValueError(f"reach must be positive, not {reach}")
    candidates = _find_candidates(docs.where(_may_contain_secret(detectors)), detectors)
    reportable_df = stage(
        candidates.withColumn("linked", _is_linked()).where("linked OR NOT weak")
    )
    joined_df = reportable_df.join(
        _join_nearby_candidates(reportable_df, reach),
        ["document", "detector", "start"],
        "left",
    )
    return joined_df.withColumn("partners", F.coalesce("partners", F.array()))


def _is_linked() -> Column:
    """Check for a complementary candidate in scope. Overlaps count only if the secret is named."""
    scope_window = Window.partitionBy("document", "scope")
    is_secret = F.col("role") == SECRET

    def any_in_scope(condition: Column) -> Column:
        return F.bool_or(condition).over(scope_window)

    def any_disjoint_in_scope(condition: Column) -> Column:
        min_end = F.min(F.when(condition, F.col("end"))).over(scope_window)
        max_start = F.max(F.when(condition, F.col("start"))).over(scope_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    has_non_secret = any_disjoint_in_scope(~is_secret) | (
        F.col("named") & any_in_scope(~is_secret)
    )
    has_secret = any_disjoint_in_scope(is_secret) | any_in_scope(
        is_secret & F.col("named")
    )
    return F.when(is_secret, has_non_secret).otherwise(has_secret)


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, with its offsets and scope.

    Spark's regex extraction doesn't return offsets, so they are computed as running sums of the
    lengths of the matches and the gaps between them.
    """
    all_detectors = [*detectors, _SCOPE_END]
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    segments = F.concat(
        *[_match_segments(i, detector) for i, detector in enumerate(all_detectors)]
    )
    matches = (
        texts.select("document", F.inline(segments)).distinct().repartition("document")
    )

    match_window = Window.partitionBy("document", "detector").orderBy("turn")
    spans = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
    )
    spans = spans.where("passed").withColumn("start", F.col("end") - F.col("length"))

    is_scope_end = F.col("detector") == len(detectors)
    scope_id = F.count_if(is_scope_end).over(
        Window.partitionBy("document").orderBy("start")
    )
    detector_cols = [
        F.lit([getattr(detector, field) for detector in all_detectors])[
            F.col("detector")
        ].alias(field)
        for field in ("kind", "role", "weak", "named")
    ]
    scoped_df = spans.withColumn("scope", scope_id).where(~is_scope_end)
    return scoped_df.select(
        "document", "scope", "detector", "start", "end", *detector_cols
    )


def _match_segments(detector_index: int, detector: Detector) -> Column:
    """Return the index, preceding gap, length and check result for each match of a detector."""
    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    pairs = F.arrays_zip(
        matches.alias("match"), F.split("text", detector.pattern).alias("gap")
    )
    return F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, match_index: F.struct(
            F.lit(detector_index).alias("detector"),
            match_index.alias("turn"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            pair["match"].rlike(detector.check).alias("passed"),
        ),
    )


def _join_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Interval-join secrets with nearby identifiers and endpoints.

    Both sides are assigned to bins of width `reach` and joined on the bin. Matches of one detector
    do not overlap, so the number of candidates per bin is bounded regardless of document size.
    """

    def explode_to_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / reach)
        bins = F.explode(
            F.sequence(first_bin, F.floor((F.col("end") + margin) / reach))
        )
        candidate = F.struct("detector", "start", "end", "named").alias(alias)
        return df.select("document", "scope", bins.alias("cell"), candidate)

    is_secret = F.col("role") == SECRET
    secrets = explode_to_bins(candidates.where(is_secret), "secret", reach)
    non_secrets = explode_to_bins(candidates.where(~is_secret), "other", 0)
    secret, other = F.col("secret"), F.col("other")
    distance = F.greatest(
        secret["start"] - other["end"], other["start"] - secret["end"]
    )
    is_near = (distance <= reach) & (secret["named"] | (distance >= 0))
    pairs = secrets.join(non_secrets, ["document", "scope", "cell"]).where(is_near)

    symmetric_links = [
        F.struct(candidate.alias("part"), partner["start"].alias("partner"))
        for candidate, partner in ((secret, other), (other, secret))
    ]
    links = pairs.select("document", F.inline(F.array(*symmetric_links)))
    return links.groupBy("document", "part.detector", "part.start").agg(
        F.array_sort(F.collect_set("partner")).alias("partners")
    )
