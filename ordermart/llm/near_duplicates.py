"""Cluster near-duplicate texts as connected components of their word shingle similarity graph.

1. Collapse exact duplicates into one node and split its DartMinHash signature into LSH bands. Nodes that match
   on a band share a bucket.
2. Compute the exact similarity between each node and the most central node of each of its buckets. This connects
   nearly every cluster, at a cost linear in its size.
3. In buckets that still contain several clusters, compare the nodes outside the largest cluster with all nodes in
   the bucket, tile by tile, and return only edges that merge two clusters. Before splitting a bucket into many
   tiles, prune nodes that provably have no such edge. No bucket is capped or skipped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import column, flat_map, text_or_empty, with_kernel_columns
from ordermart.llm.darts import (
    build_shingles,
    compute_minhash_signatures,
    weighted_jaccard,
    weighted_jaccard_to_all,
)
from ordermart.llm.texts import to_list_array, expand_group_indices, mix64
from ordermart.operators.frames import (
    broadcast_if_small,
    skew_safe_join,
    unique_column_name,
)
from ordermart.operators.graph import connected_components
from ordermart.scratch import materialize

# Approximate number of shingles on each side of a tile (probe texts and candidate texts).
TILE_SHINGLES = 1_000_000
# Once isolated nodes are pruned, a second pass can separate two large neighbouring clusters.
PRUNING_PASSES = 2


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _compute_lsh_bands(
    width: int, bands: int, rows_per_band: int, texts: pa.Array
) -> list:
    shingles = build_shingles(texts, width)
    band_values = mix64(
        compute_minhash_signatures(shingles, bands * rows_per_band)
    ).reshape(-1, rows_per_band)
    return [
        shingles.totals(),
        to_list_array(
            band_values.sum(axis=1).view(np.int64), bands * np.arange(len(texts) + 1)
        ),
    ]


def _compute_pair_similarities(width: int, left: pa.Array, right: pa.Array) -> list:
    return [weighted_jaccard(build_shingles(left, width), build_shingles(right, width))]


def _explode_shingles(
    width: int, texts: pa.Array, nodes: pa.Array, classes: pa.Array
) -> list:
    shingles = build_shingles(texts, width)
    row_indices = expand_group_indices(np.diff(shingles.bounds))[0]
    return [
        pc.take(nodes, row_indices),
        pc.take(classes, row_indices),
        shingles.elements.view(np.int64),
        shingles.weights,
    ]


def _link_clusters(width: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Return the edges of a spanning forest over the clusters that a tile's probe nodes connect."""
    labels = tile["class"].to_numpy().copy()
    edges = []
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    similarities = weighted_jaccard_to_all(
        build_shingles(tile["text"].combine_chunks(), width), probes
    )
    for probe, similarity in zip(probes, similarities, strict=True):
        matched_labels = np.unique(
            labels[(similarity >= threshold) & (labels != labels[probe])]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


class _ClusterLinker:
    """Clusters the nodes in `members` (`bucket`, `node`, `weight`) by the similarity of their `texts`."""

    def __init__(
        self, members: DataFrame, texts: DataFrame, width: int, threshold: float
    ):
        self.members = members
        self.texts = texts
        self.width = width
        self.threshold = threshold

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct candidate pairs `(a, b)` to those whose exact similarity meets the threshold."""
        pairs = skew_safe_join(pairs, self.texts.toDF("a", "text_a"), "a", "inner")
        pairs = skew_safe_join(pairs, self.texts.toDF("b", "text_b"), "b", "inner")
        scored_pairs = with_kernel_columns(
            pairs,
            ["text_a", "text_b"],
            partial(_compute_pair_similarities, self.width),
            "similarity double",
        )
        return scored_pairs.filter(F.col("similarity") >= self.threshold).select(
            "a", "b"
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each node with its bucket centres: the nodes in the largest buckets, as these are likely originals."""
        centrality = self.members.groupBy("node").agg(F.sum("size").alias("reach"))
        scored_members = self.members.join(centrality, "node")
        centres = scored_members.groupBy("bucket").agg(
            F.max(F.struct("reach", "node", "weight")).alias("centre")
        )
        pairs = skew_safe_join(self.members, centres, "bucket", "inner").filter(
            "node != centre.node"
        )
        length_filter = (
            F.expr("least(weight, centre.weight) / greatest(weight, centre.weight)")
            >= self.threshold
        )
        return pairs.filter(length_filter).selectExpr("node AS a", "centre.node AS b")

    def _mixed(self, members: DataFrame) -> DataFrame:
        """Return members of multi-cluster buckets, with each bucket's largest cluster (`main`) and tile grid size."""
        members = members.select("bucket", "node", "weight", "class")
        cluster_weights = members.groupBy("bucket", "class").agg(
            F.sum("weight").alias("weight")
        )
        buckets = cluster_weights.groupBy("bucket").agg(
            F.expr("max(struct(weight, class)).class AS main"),
            F.expr(f"ceil(sum(weight) / {TILE_SHINGLES}) AS columns"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {TILE_SHINGLES}) AS rows"),
        )
        return materialize(
            skew_safe_join(members, buckets.filter("rows > 0"), "bucket", "inner")
        )

    def _pruned(self, members: DataFrame) -> DataFrame:
        """Drop nodes that share too little shingle weight with other clusters to reach the similarity threshold."""
        nodes = members.select("node", "class").distinct().join(self.texts, "node")
        schema = "node long, class long, shingle long, count long"
        shingles = materialize(
            flat_map(
                nodes,
                ["text", "node", "class"],
                partial(_explode_shingles, self.width),
                schema,
            )
        )
        shared_shingles = (
            shingles.groupBy("shingle")
            .agg(F.expr("min(class) < max(class) AS crosses"))
            .filter("crosses")
        )
        shared_weights = (
            skew_safe_join(shingles, shared_shingles, "shingle", "left_semi")
            .groupBy("node")
            .agg(F.sum("count").alias("shares"))
        )
        candidates = materialize(
            members.join(shared_weights, "node").filter(
                F.expr("shares / weight") >= self.threshold
            )
        )
        # Tighten the upper bound: any match adds at least the bucket's minimum unshared weight to the union.
        min_unshared = candidates.groupBy("bucket").agg(
            F.expr("min(weight - shares) AS least_own")
        )
        can_match = F.expr("shares / (weight + least_own)") >= self.threshold
        return skew_safe_join(candidates, min_unshared, "bucket", "inner").filter(
            can_match
        )

    def _links_across(self, classes: DataFrame) -> DataFrame:
        """Find cross-cluster edges missed by the centre comparisons, which already cover buckets of size two."""
        members = self.members.filter("size > 2").join(classes, "node", "left")
        members = self._mixed(members.withColumn("class", F.nvl("class", "node")))
        for _ in range(PRUNING_PASSES):
            if (large_bucket_members := members.filter("rows > 1")).isEmpty():
                break
            members = members.filter("rows = 1").unionByName(
                self._mixed(self._pruned(large_bucket_members))
            )
        tile_row = "pmod(xxhash64(node), rows)"
        tile_column = "pmod(xxhash64(node), columns)"
        # A node is a candidate in every tile of its column and, unless in the main cluster, a probe across its row.
        tiles_expr = f"""array_union(
            sequence({tile_column}, rows * columns - 1, columns),
            IF(class = main, array(), sequence({tile_row} * columns, ({tile_row} + 1) * columns - 1)))"""
        tiled = members.join(self.texts, "node").withColumn(
            "tile", F.explode(F.expr(tiles_expr))
        )
        is_probe = f"class != main AND tile div columns = {tile_row} AS is_probe"
        tiled = tiled.selectExpr("bucket", "tile", "class", "text", is_probe)
        find_edges = partial(_link_clusters, self.width, self.threshold)
        return tiled.groupBy("bucket", "tile").applyInArrow(
            lambda tile: find_edges(tile), "a long, b long"
        )

    def classes(self) -> DataFrame:
        """Return the cluster label (`class`) of each `node` that has at least one edge."""
        edges = materialize(self._similar(self._pairs_with_centres().distinct()))
        clusters = materialize(connected_components(edges).toDF("node", "class"))
        cross_edges = materialize(self._links_across(clusters))
        return (
            clusters
            if cross_edges.isEmpty()
            else connected_components(clusters.union(cross_edges)).toDF("node", "class")
        )


class NearDuplicates:
    """Near-duplicate clusters in `docs`, computed and materialized on construction.

    Two texts match if the weighted Jaccard similarity of their `shingle_words`-word shingles, weighted by
    frequency, is at least `threshold`. ASCII case and whitespace type are ignored. A text shorter than one shingle
    only matches texts with the same words, so null, empty and blank texts form one cluster.

    Every match is verified on the full texts. A pair with similarity s is only missed if it matches on no band,
    with probability (1 - s^rows_per_band)^bands: by default 0.00006 at 0.8, and 0.00000000003 at 0.9.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        bands: int = 32,
        rows_per_band: int = 6,
    ):
        self._docs = docs
        hashed_docs = docs.select(
            "doc_id", text_or_empty().alias("text"), _text_digest().alias("digest")
        )
        compute_bands = partial(_compute_lsh_bands, shingle_words, bands, rows_per_band)
        sketches = with_kernel_columns(
            hashed_docs, ["text"], compute_bands, "weight double, buckets array<long>"
        ).drop("text")
        # Materialize the generated row ids before use so they stay stable across reads.
        self._rows = materialize(
            sketches.withColumn("row", F.monotonically_increasing_id())
        )
        node_aggs = [
            F.min("row").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        ]
        nodes = materialize(self._rows.groupBy("digest").agg(*node_aggs))

        node_buckets = self._rows.withColumnRenamed("row", "node").join(
            nodes.select("node"), "node", "left_semi"
        )
        node_buckets = node_buckets.select(
            F.explode("buckets").alias("bucket"), "node", "weight"
        )
        shared_buckets = (
            node_buckets.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = materialize(
            skew_safe_join(node_buckets, shared_buckets, "bucket", "inner")
        )
        candidate_nodes = broadcast_if_small(
            materialize(
                nodes.join(members, "node", "left_semi").select("digest", "node")
            )
        )
        texts = materialize(
            skew_safe_join(hashed_docs, candidate_nodes, "digest", "inner")
            .groupBy("node")
            .agg(F.first("text").alias("text"))
        )

        clustered_nodes = nodes.join(
            _ClusterLinker(members, texts, shingle_words, threshold).classes(),
            "node",
            "left",
        )
        duplicates = clustered_nodes.filter("class IS NOT NULL OR copies > 1")
        duplicates = materialize(duplicates.withColumn("class", F.nvl("class", "node")))
        representative = F.min(
            F.struct(F.isnull("first_id"), "first_id", "digest")
        ).alias("keeper")
        clusters = duplicates.groupBy("class").agg(
            representative, F.sum("copies").alias("class_size")
        )
        self._copied = materialize(
            skew_safe_join(duplicates, clusters, "class", "inner").selectExpr(
                "digest",
                "keeper.first_id AS class_id",
                "class_size",
                "digest = keeper.digest AS keeps",
            )
        )

    def classes(self) -> DataFrame:
        """Return each input row's `doc_id`, `class_id` (its cluster's lowest id) and `class_size` (in rows)."""
        return skew_safe_join(
            self._rows.select("doc_id", "digest"), self._copied, "digest"
        ).selectExpr(
            "doc_id",
            "nvl(class_id, doc_id) AS class_id",
            "nvl(class_size, 1) AS class_size",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one unchanged row per cluster, with the lowest id, even if rows or ids repeat."""
        docs = self._docs
        digest_col = unique_column_name(self._docs, "digest")
        hashed_docs = docs.withColumn(digest_col, _text_digest())
        unique_docs = skew_safe_join(
            hashed_docs,
            broadcast_if_small(self._copied.select("digest").toDF(digest_col)),
            digest_col,
            "left_anti",
        )
        packed_rows = docs.select(
            _text_digest().alias("digest"),
            F.struct(*map(column, docs.columns)).alias("row"),
        )
        representatives = broadcast_if_small(
            self._copied.filter("keeps").select("digest", "class_id")
        )
        candidates = skew_safe_join(
            packed_rows, representatives, "digest", "inner"
        ).filter("row.doc_id <=> class_id")
        deduplicated = candidates.groupBy("digest").agg(
            F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
        )
        return unique_docs.select(*map(column, docs.columns)).union(
            deduplicated.select("row.*")
        )
