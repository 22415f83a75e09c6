"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Generate candidates by prefix filtering: two similar sets share one of their rarest shingles.
   Sets sharing such a shingle are assigned to the group of the first set that contains it, so every
   similar pair (a link) falls within some group and each set belongs to few groups.
3. Split each group into blocks of bounded weight. For each pair of blocks (a tile), one task builds
   a prefix tree from the first and probes it with the second.
4. Emit link counts and a spanning forest from each task, never pairs, then merge the forests.

Counting every link in a large cluster of distinct near-duplicates takes quadratic work, distributed
evenly across tasks. Shingles are compared by 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from spotcast.llm.components import find_connected_components
from spotcast.llm.prefix_tree import PrefixTree, SetTable
from spotcast.llm.shingles import Shingler
from spotcast.llm.staging import StagingArea
from spotcast.llm.tables import document_key
from spotcast.llm.tasks import Columns, map_slices, unique_column_name
from spotcast.llm.words import to_list_array, lengths_to_bounds

# Target number of shingles per block. Each set counts as at least _MIN_SET_WEIGHT shingles.
BLOCK_SHINGLES = 250_000
_MIN_SET_WEIGHT = 250
# Extend the minimum prefix by one shingle per this many in the set. Similar sets must then share
# that many more prefix shingles, which prunes candidates that only have a line in common.
_SHINGLES_PER_EXTRA = 20


@dataclass(frozen=True)
class ShingleSimilarity:
    """Shingle size in ``words`` and minimum Jaccard ``percent`` for linking two documents."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")


def near_duplicate_classes(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle size
    yields one shingle; text that is null or has no words has no links. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    ``n_links`` counts the other rows linked to a row, including duplicates. Other columns are
    ignored.
    """
    return _cluster_documents(docs, similarity).select(
        "document.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Deduplicate repeated rows."""
    key = unique_column_name(docs, "document")
    duplicate_keys = (
        _cluster_documents(docs, similarity)
        .filter("document != first")
        .select("document")
        .toDF(key)
    )
    canonical_docs = docs.withColumn(key, document_key()).join(
        duplicate_keys, key, "anti"
    )
    return canonical_docs.dropDuplicates([key]).drop(key)


def _cluster_documents(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    texts = docs.select("text", document_key().alias("document"))
    shingler = Shingler.fitted(texts, similarity.words)
    with StagingArea(docs.sparkSession, "jaccard_join") as staging:
        profiles = staging.step(
            _build_shingle_profiles(texts, shingler, similarity.percent)
        )
        shingle_sets = staging.step(
            profiles.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("document").alias("document"),
                count("*").alias("copies"),
                first("prefix").alias("prefix"),
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        members = staging.step(
            _assign_candidate_groups(shingle_sets, similarity.percent, staging)
        )
        links = staging.step(
            _join_tiles(_build_tiles(members, texts), shingler, similarity.percent)
        )

        edges = links.filter("root < set_id").select(
            col("set_id").alias("node"), "root"
        )
        roots = find_connected_components(edges.distinct(), staging).toDF(
            "set_id", "root"
        )
        link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        clustered_sets = shingle_sets.join(roots, "set_id", "left").join(
            link_counts, "set_id", "left"
        )
        clustered_sets = clustered_sets.withColumn("root", coalesce("root", "set_id"))
        canonical_keys = clustered_sets.groupBy("root").agg(
            F.min("document").alias("first")
        )
        clusters_by_digest = clustered_sets.join(canonical_keys, "root").selectExpr(
            "digest", "first", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        return staging.result(
            profiles.join(clusters_by_digest, "digest", "left").selectExpr(
                "document",
                "n_shingles",
                "coalesce(first, document) AS first",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _build_shingle_profiles(
    texts: DataFrame, shingler: Shingler, percent: int
) -> DataFrame:
    """Compute the size, digest and prefix (rarest shingles) of each row's shingle set."""

    def profile_batch(batch: pa.Array, doc_keys: pa.Array) -> Columns:
        shingle_sets = shingler.sets(batch)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        prefix_lengths = (
            sizes * (100 - percent) // 100 + 1 + sizes // _SHINGLES_PER_EXTRA
        )
        prefixes = np.concatenate(
            [
                shingles[:n]
                for shingles, n in zip(shingle_sets, prefix_lengths, strict=True)
            ]
        )
        return {
            "document": doc_keys,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "n_shingles": sizes,
            "prefix": to_list_array(
                prefixes.view(np.int64),
                lengths_to_bounds(np.minimum(prefix_lengths, sizes)),
            ),
        }

    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, digest binary, n_shingles long, prefix array<long>"
    return map_slices(texts, profile_batch, schema)


def _assign_candidate_groups(
    shingle_sets: DataFrame, percent: int, staging: StagingArea
) -> DataFrame:
    """Return the sets that pass the prefix filter, with one row per candidate ``group``."""
    max_missing = expr(f"n_shingles * {100 - percent} div 100")
    postings = shingle_sets.select(
        "set_id",
        max_missing.alias("spare"),
        posexplode("prefix").alias("position", "shingle"),
    ).select("shingle", "set_id", (col("position") <= col("spare")).alias("leading"))
    shared_shingles = staging.step(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"), expr("min(if(leading, set_id, NULL)) AS group")
        )
        .filter("holders > 1")
        .select("shingle", "group")
    )
    min_overlap = 1 + floor((col("n_shingles") - max_missing) / _SHINGLES_PER_EXTRA)
    return (
        postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .groupBy("set_id", expr("if(leading, group, NULL)").alias("group"))
        .count()
        .groupBy("set_id")
        .agg(F.sum("count").alias("shared"), collect_list("group").alias("groups"))
        .join(shingle_sets, "set_id")
        .filter(col("shared") >= min_overlap)
        .select(
            "set_id",
            "document",
            "n_shingles",
            "copies",
            explode("groups").alias("group"),
        )
    )


def _build_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each member's text to every tile (pair of blocks) that includes its block."""
    group_weight = F.sum(greatest("n_shingles", lit(_MIN_SET_WEIGHT)))
    # Deduplicate groups with identical members, since they would produce the same links.
    groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("members"),
            bit_xor(xxhash64("set_id")).alias("roster"),
            ceil(group_weight / BLOCK_SHINGLES).alias("blocks"),
        )
        .filter("members > 1")
        .groupBy("members", "roster", "blocks")
        .agg(F.min("group").alias("group"))
    )
    assignments = (
        members.join(groups, "group")
        .groupBy("document", "set_id", "copies")
        .agg(sort_array(collect_list(struct("group", "blocks"))).alias("groups"))
    )
    return (
        texts.join(assignments, "document")
        .dropDuplicates(["set_id"])
        .select("*", posexplode("groups").alias("number", "place"))
        .selectExpr(
            "set_id",
            "copies",
            "text",
            "place.group",
            "slice(groups.group, 1, number) AS earlier_groups",
            "pmod(xxhash64(set_id), place.blocks) AS block",
            "explode(sequence(0, place.blocks - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS stored",
            "greatest(block, partner) AS probing",
        )
    )


def _join_tiles(tiles: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    """Return the linked row count and smallest connected set id for each linked set per tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        set_ids, copies, blocks = (
            tile[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        build_mask, probe_mask = (
            blocks == tile[side][0].as_py() for side in ("stored", "probing")
        )
        # Order frequent shingles first so that widely shared ones end up near the root.
        set_table = SetTable(
            [
                ~shingles[::-1]
                for shingles in shingler.sets(tile["text"].combine_chunks())
            ]
        )
        earlier_group_bits = SetTable(tile["earlier_groups"].to_numpy()).bits

        link_counts = np.zeros(len(set_ids), np.int64)
        roots = np.arange(len(set_ids))
        tree = PrefixTree(set_table, np.flatnonzero(build_mask))
        for leaf, matches in tree.matches(np.flatnonzero(probe_mask), percent):
            # Count each link once: in the first group both sets share, and from one endpoint only.
            matches = matches[
                ~(earlier_group_bits[matches] & earlier_group_bits[leaf]).any(axis=1)
            ]
            matches = matches[~build_mask[matches] | (matches > leaf)]
            link_counts[leaf] += copies[matches].sum()
            link_counts[matches] += copies[leaf]
            roots_to_merge = np.append(roots[matches], roots[leaf])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        links = pa.table(
            {"set_id": set_ids, "partners": link_counts, "root": set_ids[roots]}
        )
        return links.filter(link_counts > 0)

    return tiles.groupBy("group", "stored", "probing").applyInArrow(
        join_tile, "set_id long, partners long, root long"
    )
