"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li et al., 2021).

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes with too many exclusive shingles to reach the similarity threshold are filtered out.
3. The rest are partitioned by MinHash into groups of bounded size, each stored with the union
   of its tokens. Indexed by token, those unions form the sparse token-group matrix.
4. Each node probes the matrix with its rarest tokens. Its overlap with a group's union is an upper
   bound on its overlap with any member, so only groups that pass that bound are verified.

No step drops a link (a similar pair): partitioning only affects the number of comparisons. Words
are split on ASCII whitespace with A-Z lowercased, and shingles are identified by 64-bit hashes. A
text shorter than one shingle counts as a single shingle. Null texts and texts without words match
nothing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.arrays import (
    take_first_per_run,
    to_list_array,
    mix64,
    sizes_to_offsets,
    to_struct_array,
)
from lendspark.llm.components import connected_components, local_components
from lendspark.llm.frames import (
    broadcast_if_small,
    document_key,
    aggregate_text_partitions,
    stage_and_clean_shuffles,
    sliced_udf,
    temp_column_name,
    sanitized_text,
)
from lendspark.llm.text import shingle_sets
from lendspark.llm.token_groups import GROUP_SCHEMA, Group, links_between, links_within
from lendspark.operators.relational import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
MAX_GROUP_TOKENS = 1 << 17
MAX_GROUP_MEMBERS = 512
NUM_MIN_HASHES = 4
# The prefilter samples this many percentage points more shingles than a similar set may be missing.
PREFILTER_MARGIN_PERCENT = 15

LinkExtractor = Callable[[Group, Group, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class TokenGroupIndex:
    """Staged tables for the join: the document-to-node mapping, the groups and the node probes."""

    members: DataFrame
    groups: DataFrame
    probes: DataFrame
    percent: int


def build_index(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    group_tokens: int = MAX_GROUP_TOKENS,
) -> TokenGroupIndex:
    """Build the similarity index. Documents are linked if 100 * intersection >= `percent` * union."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    signatures = stage_and_clean_shuffles(_compute_signatures(docs, shingle_words))
    distinct_sets = signatures.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "minima"
    )
    distinct_sets = distinct_sets.agg(
        F.min("row").alias("node"), F.min_by("document", "row").alias("document")
    )
    members = lookup_join(
        signatures, distinct_sets.select("fingerprint", "node"), "fingerprint"
    ).select(
        "document",
        "document.doc_id",
        "n_shingles",
        F.coalesce("node", "row").alias("node"),
    )

    exclusive_counts = _count_exclusive_shingles(
        docs, shingle_words, 100 - percent + PREFILTER_MARGIN_PERCENT
    )
    sets_with_counts = distinct_sets.join(
        exclusive_counts, F.col("fingerprint.high") == F.col("owner"), "left"
    )
    is_candidate = 100 * F.coalesce("count", F.lit(0)) <= (100 - percent) * F.col(
        "n_shingles"
    )
    candidates = stage_and_clean_shuffles(
        sets_with_counts.where(is_candidate).select(
            "node", "document", "n_shingles", "minima"
        )
    )

    groups = stage_and_clean_shuffles(
        _build_groups(
            docs,
            stage_and_clean_shuffles(_partition_sets(candidates, group_tokens)),
            shingle_words,
        )
    )
    return TokenGroupIndex(
        members,
        groups,
        stage_and_clean_shuffles(_build_probes(groups, percent)),
        percent,
    )


def similarity_classes(index: TokenGroupIndex) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `component_size`.

    Each connected component of the similarity graph is identified by its smallest non-null id.
    Repeated rows count as duplicates of each other, and empty input gives no rows.
    """
    members = _with_roots(index.members, _find_components(index))
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, "root").select(
        "doc_id", "n_shingles", *components.columns[1:]
    )


def find_similar_pairs(index: TokenGroupIndex) -> DataFrame:
    """Return all similar pairs of distinct sets: `doc_id` <= `other_id`, `n_shared` and `n_either`.

    Each set is represented by its smallest id; see `get_duplicate_groups`. A cluster of n
    near-duplicates produces about n * n / 2 pairs, so prefer `similarity_classes` where it suffices.
    """
    group_probes = _aggregate_group_probes(
        index.probes.withColumn("root", F.lit(None).cast("long"))
    )
    schema = "left long, right long, n_shared long, n_either long"
    links = _find_intra_group_links(index, _extract_all_links, schema)
    links = links.union(
        _open_pairs(
            index,
            stage_and_clean_shuffles(
                _candidate_group_pairs(group_probes, group_probes)
            ),
            _extract_all_links,
            schema,
        )
    )
    representatives = index.members.groupBy("node").agg(F.min("doc_id"))
    links_with_ids = links.join(representatives.toDF("left", "a"), "left").join(
        representatives.toDF("right", "b"), "right"
    )
    id_cols = F.least("a", "b").alias("doc_id"), F.greatest("a", "b").alias("other_id")
    return links_with_ids.select(*id_cols, "n_shared", "n_either")


def get_duplicate_groups(index: TokenGroupIndex) -> DataFrame:
    """Map each `doc_id` to its `representative_id`, the smallest id with the same shingle set."""
    representatives = index.members.groupBy("node").agg(
        F.min("doc_id").alias("representative_id")
    )
    return index.members.join(representatives, "node").select(
        "doc_id", "representative_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep only the row with the smallest id in each component. Texts without words are all kept."""
    index = build_index(docs, shingle_words, percent)
    key_col = temp_column_name()
    members = stage_and_clean_shuffles(
        _with_roots(index.members, _find_components(index))
    )
    representative = F.min_by(
        "document", F.struct(F.isnull("doc_id"), "document")
    ).alias(key_col)
    clusters = (
        members.groupBy("root")
        .agg(representative, F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicate_keys = lookup_join(members, clusters, "root", "left_semi").select(
        F.col("document").alias(key_col)
    )

    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    representative_docs = keyed_docs.join(
        broadcast_if_small(clusters.select(key_col)), key_col, "left_semi"
    )
    return unique_docs.union(representative_docs.dropDuplicates([key_col])).drop(
        key_col
    )


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, 128-bit set fingerprint and smallest shingle hashes."""

    def compute_batch_signatures(texts: pa.Array) -> pa.StructArray:
        sizes, tokens = shingle_sets(texts, shingle_words)
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=to_struct_array(
                high=_sum_token_hashes(sizes, tokens),
                low=_sum_token_hashes(sizes, mix64(tokens)),
            ),
            minima=take_first_per_run(sizes, tokens.view(np.int64), NUM_MIN_HASHES),
        )

    return_type = (
        "n_shingles long, fingerprint struct<high: long, low: long>, minima array<long>"
    )
    signature = sliced_udf(lambda: compute_batch_signatures, return_type)(
        sanitized_text()
    ).alias("signature")
    signatures = docs.select(document_key().alias("document"), signature)
    return signatures.select(
        "document", "signature.*", F.monotonically_increasing_id().alias("row")
    )


def _sum_token_hashes(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(tokens.view(np.int64))[sizes_to_offsets(sizes)])


def _count_exclusive_shingles(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute a lower bound on the number of shingles exclusive to each set.

    Every text is scanned, but only shingles in the lowest `percent` of the hash range are counted.
    """

    def sample_shingles(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in slices:
            sizes, tokens = shingle_sets(texts, shingle_words)
            is_sampled = tokens <= np.uint64((2**64 - 1) * min(percent, 100) // 100)
            counts = np.diff(sizes_to_offsets(is_sampled)[sizes_to_offsets(sizes)])
            # Truncating is safe: a hash collision can only make an exclusive shingle look shared.
            truncated = (tokens[is_sampled] & np.uint64(2**48 - 1)).view(np.int64)
            yield pa.record_batch(
                {
                    "owner": _sum_token_hashes(sizes, tokens),
                    "low": to_list_array(counts, truncated),
                }
            )

    samples = aggregate_text_partitions(
        docs, sample_shingles, "owner long, low array<long>"
    )
    by_token = samples.select("owner", F.explode("low").alias("token")).groupBy("token")
    owner_ranges = by_token.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    return owner_ranges.where("owner = last").groupBy("owner").count()


def _partition_sets(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Bucket sets by their smallest MinHash shared with another set, splitting oversized buckets."""
    min_hashes = sets.select("node", F.posexplode("minima").alias("place", "family"))
    hashes_with_counts = lookup_join(
        min_hashes, min_hashes.groupBy("family").count(), "family"
    )
    bucket_key = F.min_by("family", F.struct(F.col("count") == 1, "place")).alias(
        "family"
    )
    bucketed = sets.join(hashes_with_counts.groupBy("node").agg(bucket_key), "node")

    token_load = F.least(F.col("n_shingles") / group_tokens, F.lit(1.0))
    num_splits = F.ceil(
        F.sum(F.greatest(token_load, F.lit(1 / MAX_GROUP_MEMBERS)))
    ).alias("parts")
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("node"), F.col("parts"))).alias(
        "group"
    )
    with_splits = lookup_join(
        bucketed, bucketed.groupBy("family").agg(num_splits), "family"
    )
    return with_splits.select("document", "node", group_id)


def _build_groups(
    docs: DataFrame, assignments: DataFrame, shingle_words: int
) -> DataFrame:
    """Build one row per `group`, with its members and their token union in `content`."""

    def encode_group(members: pa.Table) -> pa.Table:
        sizes, tokens = shingle_sets(members["text"].combine_chunks(), shingle_words)
        group = Group.of(members["node"].to_numpy(), sizes, tokens.view(np.int64))
        return pa.table({"group": members["group"][:1], "content": group.stored()})

    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    members = (
        texts.join(broadcast_if_small(assignments), "document")
        .drop("document")
        .distinct()
    )
    return members.groupBy("group").applyInArrow(
        encode_group, f"group long, content {GROUP_SCHEMA}"
    )


def _build_probes(groups: DataFrame, percent: int) -> DataFrame:
    """Build each node's probes: those of its rarest tokens that also occur in other groups."""
    matrix = groups.select("group", F.explode("content.union").alias("token"))
    token_counts = matrix.groupBy("token").count().where("count > 1")
    shared_col = F.collect_list(F.struct("token", "count")).alias("shared")
    shared_by_group = (
        lookup_join(matrix, token_counts, "token", "inner")
        .groupBy("group")
        .agg(shared_col)
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, content, shared_tokens in zip(*batch.columns):
                group, (tokens, counts) = (
                    Group.read(content),
                    shared_tokens.values.flatten(),
                )
                frequencies = np.ones(len(group.union), np.int64)
                frequencies[np.searchsorted(group.union, tokens)] = counts
                if probes := group.probes(frequencies, percent):
                    yield probes.append_column(
                        "group", pa.repeat(group_id, len(probes))
                    )

    schema = (
        "token long, node long, needs long, offers long, leading boolean, group long"
    )
    return groups.join(shared_by_group, "group").mapInArrow(generate_probes, schema)


def _find_components(index: TokenGroupIndex) -> DataFrame:
    """Find connected components without comparing every pair of groups in a large cluster.

    The first pass compares each group with one hub per token, which connects such a cluster in
    linear time. The second pass compares the remaining pairs, skipping those already connected.
    """
    schema = "left long, right long"
    group_probes = _aggregate_group_probes(
        index.probes.withColumn("root", F.col("node"))
    )
    hub = F.min(F.struct(*group_probes.columns[1:])).alias("hub")
    hubs = (
        group_probes.where(F.col("leading"))
        .groupBy("token")
        .agg(hub)
        .select("token", "hub.*")
    )
    hub_pairs = stage_and_clean_shuffles(_candidate_group_pairs(hubs, group_probes))
    links = _find_intra_group_links(index, _extract_spanning_links, schema)
    roots = connected_components(
        links.union(_open_pairs(index, hub_pairs, _extract_spanning_links, schema))
    )

    group_probes = stage_and_clean_shuffles(
        _aggregate_group_probes(_with_roots(index.probes, roots))
    )
    root_counts = (
        group_probes.where("root IS NOT NULL").groupBy("token", "root").count()
    )
    dominant_roots = root_counts.groupBy("token").agg(
        F.max_by("root", F.struct("count", "root")).alias("root")
    )
    unmatched_probes = group_probes.join(dominant_roots, ["token", "root"], "left_anti")
    remaining_pairs = stage_and_clean_shuffles(
        _candidate_group_pairs(unmatched_probes, group_probes).join(
            hub_pairs, hub_pairs.columns, "left_anti"
        )
    )
    if remaining_pairs.isEmpty():
        return roots
    return connected_components(
        roots.union(
            _open_pairs(index, remaining_pairs, _extract_spanning_links, schema)
        )
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _aggregate_group_probes(probes: DataFrame) -> DataFrame:
    """Aggregate probes by token and group, keeping the loosest bounds and the root if it is unique."""
    return probes.groupBy("token", "group").agg(
        F.bool_or("leading").alias("leading"),
        F.min("needs").alias("needs"),
        F.max("offers").alias("offers"),
        F.when(F.min("root") == F.max("root"), F.min("root")).alias("root"),
    )


def _candidate_group_pairs(
    left_probes: DataFrame, right_probes: DataFrame
) -> DataFrame:
    """Return the distinct group pairs that share a probe token and could contain a new link."""
    left_probe = F.col("ours")
    right_probe = F.col("theirs")
    joined = lookup_join(
        left_probes.select("token", F.struct("*").alias("ours")),
        right_probes.select("token", F.struct("*").alias("theirs")),
        "token",
        "inner",
    )
    candidates = joined.where(
        (left_probe["group"] != right_probe["group"])
        & (left_probe["leading"] | right_probe["leading"])
        & (left_probe["needs"] <= right_probe["offers"])
        & (right_probe["needs"] <= left_probe["offers"])
        & F.coalesce(left_probe["root"] != right_probe["root"], F.lit(True))
    )
    group_ids = left_probe["group"], right_probe["group"]
    left = F.least(*group_ids).alias("left")
    right = F.greatest(*group_ids).alias("right")
    return candidates.select(left, right).distinct()


def _find_intra_group_links(
    index: TokenGroupIndex, report: LinkExtractor, returns: str
) -> DataFrame:
    """Find the links within each group and extract them with `report`."""
    multi_node_groups = index.groups.where(F.size("content.nodes") > 1).select(
        "content"
    )
    return multi_node_groups.mapInArrow(
        _make_group_verifier(index.percent, report), returns
    )


def _open_pairs(
    index: TokenGroupIndex, pairs: DataFrame, report: LinkExtractor, returns: str
) -> DataFrame:
    """Verify the candidate group pairs and extract the links between them with `report`."""

    def load_groups(side: str) -> DataFrame:
        group_ids = broadcast_if_small(pairs.select(side))
        return index.groups.toDF(side, f"{side}_content").join(
            group_ids, side, "left_semi"
        )

    # Hubs are mostly on the left. Join that side last so skew handling sees their full data size.
    joined = pairs.join(load_groups("right"), "right").join(load_groups("left"), "left")
    pair_contents = joined.select("left_content", "right_content")
    return pair_contents.mapInArrow(
        _make_group_verifier(index.percent, report), returns
    )


def _make_group_verifier(percent: int, report: LinkExtractor) -> Callable:
    def verify_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                groups = [Group.read(content) for content in row]
                overlaps = (links_within if len(groups) == 1 else links_between)(
                    *groups, percent
                )
                if overlaps.any():
                    yield pa.record_batch(report(groups[0], groups[-1], overlaps))

    return verify_groups


def _extract_all_links(
    left: Group, right: Group, overlaps: np.ndarray
) -> dict[str, np.ndarray]:
    left_idx, right_idx = np.nonzero(np.triu(overlaps) if left is right else overlaps)
    intersection_sizes = overlaps[left_idx, right_idx]
    return {
        "left": left.nodes[left_idx],
        "right": right.nodes[right_idx],
        "n_shared": intersection_sizes,
        "n_either": left.sizes[left_idx] + right.sizes[right_idx] - intersection_sizes,
    }


def _extract_spanning_links(
    left: Group, right: Group, overlaps: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce the links to at most one edge per member, preserving their connected components."""
    nodes, adjacency = left.nodes, overlaps > 0
    if left is not right:
        nodes = np.concatenate([left.nodes, right.nodes])
        adjacency = np.pad(adjacency, ((0, len(right.nodes)), (len(left.nodes), 0)))
    roots = nodes[local_components(adjacency | adjacency.T)]
    return {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
