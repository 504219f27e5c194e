"""Exact Jaccard self-join of word shingle sets, using a token-group matrix.

Similar sets are partitioned into groups of bounded size, and the matrix records the tokens in each
group. A set's overlap with a group's tokens gives an upper bound on its similarity to every member,
so only sets that pass this bound are compared with the group (Li, Yu and Koudas, "LES3:
Learning-based Exact Set Similarity Search", 2021). Grouping affects performance, never the result.

1. Apply the coarsest bound, treating all other documents as one group. This prunes most documents.
2. Deduplicate identical sets, and group the distinct ones by their most frequent MinHash band.
3. Apply the same bound against all other groups combined to find cross-group candidates.
4. Apply prefix and positional filters: two similar sets share one of their rarest tokens, and have
   enough tokens after it for each other's size. Only groups that pass are looked up in the matrix,
   so boilerplate and page templates do not cause an all-pairs comparison of groups.
5. Compare each group's members with each other and with the remaining candidates. Tasks return one
   row per linked set rather than per pair, and connected components are computed from those rows.

When links are not counted, sets already known to be connected need not be compared. The groups in a
cluster of near duplicates (the ``crowd`` column) are then connected through one representative set
each, and are only compared with sets outside the cluster.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelkin.llm import overlaps
from reelkin.llm.rows import deduplicate_by_doc_id, unwrap_rows, wrap_rows
from reelkin.llm.shingles import compute_shingle_profiles, shingle_set
from reelkin.operators.graph import find_connected_components
from reelkin.plans.scratch import materialize, materialize_with_count, scratch_scope
from reelkin.plans.skew import HotKeys, look_up, auto_tiled_join
from reelkin.settings import ROWS_PER_TASK

WIDTH, THRESHOLD = 5, 0.8

_SET_COLUMNS = ["doc_id", "copies", "n_shingles"]

# Task load of one set, in tokens. The fixed overhead caps the number of small sets per task.
_LOAD_EXPR = "n_shingles + 128"

# A component that fills this fraction of a group's capacity may be part of a larger cluster.
_LARGE_COMPONENT_FRACTION = 1 / 8
_NULL_COMPONENT_EXPR = (
    "CAST(NULL AS STRUCT<component_size: BIGINT, component_id: BIGINT>) AS crowd"
)


def _max_group_load(df: DataFrame) -> int:
    """Return half a task's capacity, leaving the other half for sets compared with the group."""
    return max(1, ROWS_PER_TASK.of(df.sparkSession) // 2)


def _meets_threshold(numerator: str, denominator: str, threshold: Fraction) -> str:
    return f"{threshold.denominator}L * {numerator} >= {threshold.numerator}L * {denominator}"


def _max_match_size(overlap: str, threshold: Fraction) -> str:
    """Return SQL for the maximum size of a matching set, given ``overlap`` shared tokens."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({numerator + denominator}L * {overlap} DIV {numerator} - n_shingles)"


def _prefix_length(threshold: Fraction) -> str:
    """Return SQL for the length of the ``cells`` prefix holding each match's rarest shared token.

    Enough tokens must remain from that position to match a set no smaller than the smallest one
    with the token (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    remaining = "(size(cells) - pos)"
    can_match = f"{_max_match_size(remaining, threshold)} >= greatest({remaining}, cell.smallest)"
    return f"array_max(transform(cells, (cell, pos) -> if({can_match}, pos + 1, 0)))"


def _assign_groups(sets: DataFrame) -> DataFrame:
    """Assign each set a ``group_id``, and flag guaranteed singletons as ``alone``.

    Each set is bucketed by its most frequent band, so a cluster of near duplicates lands in a few
    buckets rather than one large bucket and many small ones. Large buckets are split by salting.
    """
    bands = sets.select(*_SET_COLUMNS, explode("bands").alias("family"))
    shared_bands, n_shared_bands = materialize_with_count(
        bands.groupBy("family").count().filter("count > 1")
    )
    bucketed = materialize(
        look_up(bands, shared_bands, "family", n_shared_bands, "left")
        .groupBy(*_SET_COLUMNS)
        .agg(F.max(struct("count", "family")).alias("best"))
        .selectExpr(*_SET_COLUMNS, "best.family", "best.count IS NULL AS alone")
    )
    bucket_loads = bucketed.groupBy("family").agg(expr(f"sum({_LOAD_EXPR}) AS size"))
    hot_keys = HotKeys.from_sizes(bucket_loads, "family", _max_group_load(sets))
    bucketed = (
        hot_keys.divide(bucketed) if hot_keys else bucketed.withColumn("salt", lit(0))
    )
    return bucketed.selectExpr(
        "xxhash64(family, salt) AS group_id",
        *_SET_COLUMNS,
        "alone",
        _NULL_COMPONENT_EXPR,
    )


def _find_cross_group_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that may link outside their group and cluster.

    Each set keeps only the tokens that also occur outside, sorted rarest first.
    """
    set_tokens = members.select(
        "group_id", "crowd", *_SET_COLUMNS, explode("tokens").alias("token")
    )
    cluster_or_group_id = coalesce("crowd.component_id", "group_id")
    shared_tokens, n_shared_tokens = materialize_with_count(
        set_tokens.groupBy("token")
        .agg(
            count("*").alias("frequency"),
            F.min("n_shingles").alias("smallest"),
            (F.min(cluster_or_group_id) < F.max(cluster_or_group_id)).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    tokens_by_frequency = sort_array(
        collect_list(struct("frequency", "token", "smallest"))
    )
    return (
        look_up(set_tokens, shared_tokens, "token", n_shared_tokens)
        .groupBy("group_id", "crowd", *_SET_COLUMNS)
        .agg(tokens_by_frequency.alias("cells"))
        .withColumn("prefix_length", expr(_prefix_length(threshold)))
        .filter("prefix_length > 0")
        .selectExpr(
            "group_id", "crowd", *_SET_COLUMNS, "cells.token AS tokens", "prefix_length"
        )
        .withColumn(
            "load", F.sum(expr(_LOAD_EXPR)).over(Window.partitionBy("group_id"))
        )
    )


def _build_token_group_matrix(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per group and token of the cross-group candidates.

    Among the sets with the token in their prefix, ``smallest`` is the minimum set size and
    ``reach`` is the maximum size of a possible match. Both are null if there are no such sets.
    """
    max_match_size = _max_match_size("(size(tokens) - pos)", threshold)
    return (
        candidates.select("*", posexplode("tokens").alias("pos", "token"))
        .groupBy("group_id", "crowd", "load", "token")
        .agg(
            expr("min(if(pos < prefix_length, n_shingles, NULL)) AS smallest"),
            expr(f"max(if(pos < prefix_length, {max_match_size}, NULL)) AS reach"),
        )
    )


def _route_candidates_to_groups(matrix: DataFrame) -> DataFrame:
    """Return ``(guest_id, load, group_id)`` for pairs of groups that share a prefix token.

    Pairs within one cluster are excluded. The probe side (``guest_id``) is the group in the smaller
    cluster, or else the smaller group. A token's largest cluster is therefore never on the probe
    side, and is filtered out before the join could pair its groups with each other.
    """
    prefixes = matrix.filter("smallest IS NOT NULL")
    largest_clusters = (
        prefixes.filter("crowd IS NOT NULL")
        .groupBy("token")
        .agg(expr("max(crowd) crowd"))
    )
    group_stats = struct("crowd", "load", "group_id", "smallest", "reach")
    probes = prefixes.join(largest_clusters, ["token", "crowd"], "left_anti")
    probes = probes.select(
        "token", col("group_id").alias("guest_id"), group_stats.alias("a")
    )
    return (
        auto_tiled_join(
            probes,
            prefixes.select("token", "group_id", group_stats.alias("b")),
            "token",
        )
        .filter("a < b AND (a.crowd = b.crowd) IS NOT TRUE")
        .filter("a.reach >= b.smallest AND b.reach >= a.smallest")
        .select("guest_id", "a.load", "group_id")
        .distinct()
    )


def _links_between_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return links across groups and clusters, one ``overlaps.LINKS_SCHEMA`` row per set and task."""
    candidates, n_candidates = materialize_with_count(
        _find_cross_group_candidates(members, threshold)
    )
    empty_links = candidates.selectExpr(
        "doc_id", "doc_id AS root_id", "0L AS n_links"
    ).limit(0)
    if not n_candidates:
        return empty_links
    matrix = materialize(_build_token_group_matrix(candidates, threshold))
    group_pairs, n_group_pairs = materialize_with_count(
        _route_candidates_to_groups(matrix)
    )
    if not n_group_pairs:
        return empty_links
    candidates = candidates.select("group_id", *_SET_COLUMNS, "tokens")
    probe_loads = group_pairs.groupBy("group_id").agg(F.sum("load").alias("size"))
    hot_keys = HotKeys.from_sizes(probe_loads, "group_id", _max_group_load(candidates))

    def cogroup_and_compare(
        probes: DataFrame, targets: DataFrame, compare: Callable, schema
    ) -> DataFrame:
        """Compare probe sets with their target group, replicating hot groups across tasks."""
        targets = (
            hot_keys.copy(targets)
            if hot_keys
            else targets.withColumn("salt", expr("0L"))
        )
        keys = ["group_id", "salt"]
        cogrouped = probes.groupBy(*keys).cogroup(targets.groupBy(*keys))
        return cogrouped.applyInArrow(
            lambda left, right: compare(left, right, threshold), schema
        )

    group_pairs = (
        hot_keys.divide(group_pairs)
        if hot_keys
        else group_pairs.withColumn("salt", expr("0L"))
    )
    probes = auto_tiled_join(
        group_pairs.drop("load"),
        candidates.selectExpr("group_id AS guest_id", *_SET_COLUMNS, "tokens"),
        "guest_id",
    )
    probes = probes.select("group_id", "salt", *_SET_COLUMNS, "tokens")
    group_tokens = matrix.groupBy("group_id").agg(collect_list("token").alias("tokens"))
    qualifying = cogroup_and_compare(
        probes, group_tokens, overlaps.qualifying, probes.schema.toNullable()
    )
    qualifying, n_qualifying = materialize_with_count(qualifying)
    target_group_ids = qualifying.select("group_id").distinct()
    targets = look_up(
        candidates, target_group_ids, "group_id", n_qualifying, "left_semi"
    )
    return cogroup_and_compare(
        qualifying, targets, overlaps.links, overlaps.LINKS_SCHEMA
    )


def _links_within_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    def self_join_group(group: pa.Table) -> pa.Table:
        return overlaps.links(group, group, threshold)

    non_singletons = members.filter("NOT alone").select(
        "group_id", *_SET_COLUMNS, "tokens"
    )
    return non_singletons.groupBy("group_id").applyInArrow(
        self_join_group, overlaps.LINKS_SCHEMA
    )


def _find_all_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    cross_group_links = _links_between_groups(members, threshold)
    return materialize(
        _links_within_groups(members, threshold).union(cross_group_links)
    )


def _label_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id, component_size)`` for the linked sets."""
    edges = links.filter("doc_id != root_id").selectExpr(
        "doc_id node_id", "root_id other_id"
    )
    return find_connected_components(edges).withColumnRenamed("node_id", "doc_id")


def _find_spanning_links(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough links to produce the same connected components as ``_find_all_links``.

    Each large component within a group is represented by its hub, the set with the most links, and
    the hubs are compared with each other. Components with connected hubs form a cluster, within
    which further comparisons are skipped.
    """
    local_links = materialize(_links_within_groups(members, threshold))
    hubs, n_hubs = materialize_with_count(
        local_links.groupBy("root_id")
        .agg(
            expr("max(struct(n_links, doc_id)).doc_id AS doc_id"),
            expr("count(*) AS n_sets"),
        )
        .join(sets, "doc_id")
        .filter(
            expr(f"n_sets * ({_LOAD_EXPR})")
            >= _LARGE_COMPONENT_FRACTION * _max_group_load(sets)
        )
    )
    if n_hubs > 1:
        grouped_hubs = look_up(
            members.select("doc_id", "tokens"), _assign_groups(hubs), "doc_id", n_hubs
        )
        clusters = _label_connected_components(
            _find_all_links(materialize(grouped_hubs), threshold)
        ).join(hubs, "doc_id")
        clusters = clusters.selectExpr(
            "root_id", "struct(component_size, component_id) AS crowd"
        )
        clustered_sets, n_clustered_sets = materialize_with_count(
            look_up(local_links, clusters, "root_id", n_hubs).select("doc_id", "crowd")
        )
        members = look_up(
            members.drop("crowd"), clustered_sets, "doc_id", n_clustered_sets, "left"
        )
        members = members.withColumn("group_id", xxhash64("group_id", "crowd"))
    return materialize(local_links.union(_links_between_groups(members, threshold)))


def _compute_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Compute ``jaccard_components`` for documents already deduplicated by id."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    threshold = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(col("doc_id").cast("long"), "text")

    with scratch_scope() as keep:
        profiles = keep(materialize(compute_shingle_profiles(docs, width)))
        sets, n_sets = materialize_with_count(
            profiles.filter(
                f"n_shingles > 0 AND {_meets_threshold('n_shared', 'n_shingles', threshold)}"
            )
            .groupBy("digest", "n_shingles", "bands")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        members = look_up(docs, _assign_groups(sets), "doc_id", n_sets)
        members = materialize(
            members.withColumn("tokens", shingle_set("text", width)).drop("text")
        )
        if count_links:
            links = _find_all_links(members, threshold)
        else:
            links = _find_spanning_links(sets, members, threshold)

        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        components_by_digest = (
            sets.join(_label_connected_components(links), "doc_id", "left")
            .join(degrees, "doc_id", "left")
            .selectExpr(
                "digest",
                "nvl(component_id, doc_id) AS component_id",
                "nvl(n_links, 0) + copies - 1 AS n_links",
            )
        )
        components_by_digest = keep(
            materialize(components_by_digest.filter("n_links > 0"))
        )

    components = look_up(
        profiles, components_by_digest, "digest", n_sets, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )
    return components if count_links else components.drop("n_links")


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` document.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. ``n_links`` counts a document's matches, including exact duplicates, and
    ``component_id`` is the lowest id in its connected component. Shingles are compared by 64-bit
    hashes. If ``count_links`` is false, ``n_links`` is omitted; the components are the same, and
    large clusters of near duplicates are much cheaper to process.

    A text with fewer than ``width`` words is one shingle, and a text that is null or has no words
    has no links. Rows with a null id are ignored, as are other columns. Duplicate ids are
    deduplicated, keeping the text that sorts last.
    """
    return _compute_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        width,
        threshold,
        count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``jaccard_components``, with all its columns.

    Rows with a null id are kept without being compared, as are texts without words. Rows with the
    same id are deduplicated first, keeping the one whose text sorts last.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    components = _compute_components(unique_docs, width, threshold, count_links=False)
    duplicate_ids, n_duplicates = materialize_with_count(
        components.filter("doc_id != component_id").select("doc_id")
    )
    wrapped = wrap_rows(unique_docs, doc_id=col("doc_id").cast("long"))
    deduplicated = unwrap_rows(
        look_up(wrapped, duplicate_ids, "doc_id", n_duplicates, "left_anti")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))
