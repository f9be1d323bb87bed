"""Exact Jaccard similarity join on word shingles, and the near-duplicate groups formed by its matches.

1. Documents with too many shingles that occur nowhere else cannot match, and are pruned up front.
2. The remaining distinct sets are assigned to index shards of bounded size by their rarest shingles, and each
   shard is self-joined using DivideSkip.
3. Each set then probes the other shards that contain one of those shingles.

Sets that are already connected are not compared again. A large group of near duplicates can therefore span many
shards and cost a few searches per member instead of an all-pairs comparison.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trunkline.llm.corpus import (
    select_document_texts,
    join_decisions,
    deduplicate_by_id,
    stored,
)
from trunkline.llm.jaccard_shard import list_links, merge_components
from trunkline.llm.shingles import SimilarityConfig, set_prefixes, whole_sets
from trunkline.operators.graph.components import with_components
from trunkline.operators.rows import union_all
from trunkline.operators.skew import (
    skew_join,
    get_shuffle_partitions,
    with_group_aggregates,
)

_POSTINGS_PER_SHARD = 1_000_000
# Similar sets that fall below the threshold must all be compared, so limit how much of one family a shard gets.
_POSTINGS_PER_FAMILY = 30_000
# Fixed overhead per set, measured in postings. It bounds the number of tiny sets in a shard.
_POSTINGS_PER_SET = 100
# One set in this many is also indexed in the parent bucket of its family, which connects the buckets.
_REPRESENTATIVE_RATE = 8


class SimilarPairs(NamedTuple):
    """`pairs` holds `set_id`, a greater `other_id` and their `jaccard`; `members` maps `doc_id` to `set_id`."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with too few words for a shingle
    becomes a single shingle. A null or blank text has no shingles and matches nothing. Texts are never
    truncated, and shingles are compared by 64-bit hashes. Ids are handled as in `deduplicate_by_id`.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    flagged_docs = _flag_candidates(texts, similarity)
    sets, distinct_sets = _build_candidate_sets(texts, flagged_docs, similarity)
    groups = distinct_sets.join(
        _connect(
            sets, _select_prefix_shingles(sets, distinct_sets, similarity), similarity
        ),
        "set_id",
        "left",
    )
    groups = groups.selectExpr(
        "fingerprint", "coalesce(component, set_id) AS component"
    )
    members = skew_join(
        sets.select(col("set_id").alias("doc_id"), "fingerprint"),
        groups,
        "fingerprint",
        "doc_id",
    )
    return flagged_docs.join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    return join_decisions(deduplicate_by_id(docs), duplicate_ids, "doc_id", "left_anti")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return the individual matching pairs behind the groups from `find_near_duplicate_groups`.

    Documents with identical sets share a `set_id`, their smallest id, and only distinct sets are paired.
    """
    texts = select_document_texts(docs)
    sets, distinct_sets = _build_candidate_sets(
        texts, _flag_candidates(texts, similarity), similarity
    )
    prefix_shingles = _select_prefix_shingles(sets, distinct_sets, similarity)
    assignments, num_shards = _place(prefix_shingles)
    prefix_shingles = stored(
        prefix_shingles.select("set_id", "shingle").join(assignments, "set_id")
    )
    routed_sets = _route_sets_to_shards(
        sets,
        prefix_shingles,
        stored(_find_cross_component_lists(prefix_shingles)),
        lit(True),
    )
    schema = "set_id long, other_id long, jaccard double"
    pairs = _partition_by_shard(routed_sets, num_shards).mapInArrow(
        partial(list_links, similarity=similarity), schema
    )
    members = skew_join(
        sets.select(col("set_id").alias("doc_id"), "fingerprint"),
        distinct_sets,
        "fingerprint",
        "doc_id",
    )
    return SimilarPairs(
        pairs,
        texts.join(members, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(set_id, doc_id) AS set_id"
        ),
    )


def _flag_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `suspect`, true if enough shingles in the hash-ordered prefix are shared."""
    schema = "doc_id long, n_shingles long, most_private long, prefix array<long>"
    prefixes = stored(
        texts.mapInArrow(partial(set_prefixes, similarity=similarity), schema)
    )
    doc_frequencies = prefixes.select(
        "doc_id", explode("prefix").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = doc_frequencies.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unshared_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    is_candidate = (col("n_shingles") > 0) & (
        coalesce("private", lit(0)) <= col("most_private")
    )
    return stored(
        prefixes.join(unshared_counts, "doc_id", "left").select(
            "doc_id", "n_shingles", is_candidate.alias("suspect")
        )
    )


def _build_candidate_sets(
    texts: DataFrame, flagged_docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's full shingle set, and the `size` and smallest `set_id` for each `fingerprint`."""
    candidates = join_decisions(
        texts, flagged_docs.filter("suspect").select("doc_id"), "doc_id", "left_semi"
    )
    sets = candidates.mapInArrow(
        partial(whole_sets, similarity=similarity), "set_id long, shingles array<long>"
    )
    summary_columns = {
        "fingerprint": struct(
            *(xxhash64(lit(half), "shingles").alias(half) for half in ("high", "low"))
        ),
        "size": size("shingles"),
    }
    sets = stored(sets.withColumns(summary_columns))
    return sets, stored(
        sets.groupBy(*summary_columns).agg(F.min("set_id").alias("set_id"))
    )


def _place(prefix_shingles: DataFrame) -> tuple[DataFrame, int]:
    """Assign each set to a `shard` as a singleton `component`. Return the assignments and the number of shards.

    Sets with the same most frequent prefix shingle form a family, and are co-located since they must be compared anyway.
    A large family is split into buckets that form a binary tree; `parent` is the shard of the parent bucket.
    """
    most_frequent_shingle = F.max(struct("count", "shingle"))["shingle"]
    members = stored(
        prefix_shingles.groupBy("set_id", "size").agg(
            most_frequent_shingle.alias("family")
        )
    )
    load = F.sum(col("size") + _POSTINGS_PER_SET)
    total_load = members.agg(load).first()[0] or 1
    num_shards = max(
        get_shuffle_partitions(prefix_shingles.sparkSession),
        math.ceil(total_load / _POSTINGS_PER_SHARD),
    )
    num_buckets = ceil(load / _POSTINGS_PER_FAMILY).alias("parts")
    bucket = pmod(xxhash64("set_id"), "parts")

    def shard_for_bucket(bucket_id: Column) -> Column:
        return ((pmod("family", lit(num_shards)) + bucket_id) % num_shards).cast("int")

    assignment_columns = {
        "component": col("set_id"),
        "shard": shard_for_bucket(bucket),
        "parent": shard_for_bucket(shiftright(bucket, 1)),
    }
    with_bucket_counts = with_group_aggregates(
        members, "family", num_buckets, spread_by="set_id"
    )
    return (
        stored(
            with_bucket_counts.withColumns(assignment_columns).select(
                "set_id", *assignment_columns
            )
        ),
        num_shards,
    )


def _connect(
    sets: DataFrame, prefix_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected `component` of each set that shares prefix shingles with other sets."""
    assignments, num_shards = _place(prefix_shingles)

    def search_shards(df: DataFrame, among_residents: bool) -> DataFrame:
        merge = partial(
            merge_components, similarity=similarity, among_residents=among_residents
        )
        return stored(
            _partition_by_shard(df, num_shards).mapInArrow(
                merge, "component long, joins long"
            )
        )

    is_representative = pmod(F.hash("set_id"), lit(_REPRESENTATIVE_RATE)) == 0
    index_shards = array_distinct(
        array("shard", when(is_representative, col("parent")).otherwise(col("shard")))
    )
    index_rows = assignments.withColumns(
        {"shard": explode(index_shards), "visiting": lit(False)}
    )
    local_merges = search_shards(
        join_decisions(sets, index_rows, "set_id", "inner"), among_residents=True
    )
    local_components = stored(
        _relabel_components(
            assignments.drop("parent"), _resolve_component_merges(local_merges)
        )
    )

    prefix_shingles = prefix_shingles.select("set_id", "shingle").join(
        local_components, "set_id"
    )
    cross_shard_merges = []
    # Probe with one member per component first. That merges a large group's families, so the rest need not probe.
    for should_probe in (col("set_id") == col("component"), lit(True)):
        posting_lists = stored(_find_cross_component_lists(prefix_shingles))
        if posting_lists.isEmpty():
            break
        prefix_shingles = stored(
            skew_join(
                prefix_shingles,
                posting_lists.select("shingle"),
                "shingle",
                "set_id",
                "left_semi",
            )
        )
        # The leader can skip probing: of any two components in a posting list, at least one is not the leader.
        routed_sets = _route_sets_to_shards(
            sets,
            prefix_shingles,
            posting_lists,
            should_probe & (col("component") != col("leader")),
        )
        cross_shard_merges.append(search_shards(routed_sets, among_residents=False))
        prefix_shingles = _relabel_components(
            prefix_shingles,
            cross_shard_merges[-1]
            .groupBy("component")
            .agg(F.min("joins").alias("joins")),
        )
    return (
        _relabel_components(
            local_components, _resolve_component_merges(union_all(cross_shard_merges))
        )
        if cross_shard_merges
        else local_components
    )


def _resolve_component_merges(merges: DataFrame) -> DataFrame:
    """Map each merged `component` to `joins`, the smallest component reachable through the merges of all shards."""
    edges = merges.toDF("a", "b")
    components = with_components(
        edges.select(explode(array("a", "b")).alias("node")).distinct(), "node", edges
    )
    with_min_node = with_group_aggregates(
        components, "component", F.min("node").alias("joins"), spread_by="node"
    )
    return with_min_node.select(col("node").alias("component"), "joins")


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(df, merges, "component", spread_by="set_id")
    return joined.withColumn("component", coalesce("joins", "component")).drop("joins")


def _select_prefix_shingles(
    sets: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefix-filter each distinct set's shared shingles, dropping as many of the most frequent as the threshold allows.

    Two matching sets both keep the rarest shingle they share. `count` is the number of sets containing the shingle.
    """
    deduplicated_sets = join_decisions(
        sets, distinct_sets.select("set_id"), "set_id", "left_semi"
    )
    postings = deduplicated_sets.select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = stored(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    ranked = skew_join(postings, shared_shingles, "shingle", "set_id", "inner")
    ranked = ranked.withColumn("rank", row_number().over(frequency_window).cast("long"))
    in_prefix = 100 * col("rank") >= similarity.percent * col("size").cast("long")
    return stored(ranked.filter(in_prefix).drop("rank"))


def _find_cross_component_lists(prefix_shingles: DataFrame) -> DataFrame:
    """Find shingles that span components, with their `shards` and `leader`, the component with most sets in one shard."""
    posting_lists = (
        prefix_shingles.groupBy("shingle", "shard", "component")
        .count()
        .groupBy("shingle")
    )
    posting_lists = posting_lists.agg(
        F.max(struct("count", "component"))["component"].alias("leader"),
        sort_array(collect_set("shard")).alias("shards"),
        (F.min("component") < F.max("component")).alias("across"),
    )
    return posting_lists.filter("across").drop("across")


def _route_sets_to_shards(
    sets: DataFrame,
    prefix_shingles: DataFrame,
    posting_lists: DataFrame,
    should_probe: Column,
) -> DataFrame:
    """Route each set to its own shard for indexing, and as a probe to its posting lists' shards where `should_probe`."""
    probe_postings = (
        skew_join(prefix_shingles, posting_lists, "shingle", "set_id", "inner")
        .filter(should_probe)
        .groupBy("set_id", "component")
    )
    routes = probe_postings.agg(
        array_distinct(flatten(collect_set("shards"))).alias("shards")
    )
    probe_rows = routes.select(
        "set_id",
        "component",
        explode("shards").alias("shard"),
        lit(True).alias("visiting"),
    )
    index_rows = prefix_shingles.select(
        "set_id", "component", "shard", lit(False).alias("visiting")
    ).distinct()
    return join_decisions(sets, index_rows.union(probe_rows), "set_id", "inner")


def _partition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    partitioned = df.select(
        "shard", "visiting", "component", "shingles"
    ).repartitionById(num_shards, "shard")
    return partitioned.sortWithinPartitions("shard", "visiting")
