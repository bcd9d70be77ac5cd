"""Cluster near-duplicate documents using bottom-k MinHash sketches from one hash function.

1. Sketch each document by its k smallest shingle hashes. Documents with identical shingle sets are
   collapsed into one representative.
2. Apply prefix filtering: similar documents have heavily overlapping sketches, so they share one of
   their rarest values. Indexing only those keeps documents out of boilerplate posting lists.
3. Merge posting lists with the same minimum document id into a block. Within a block, filter pairs
   by the estimate from the union of their sketches, then verify with exact Jaccard similarity.
4. Partition large blocks into tiles of bounded size, replicating a few anchor documents to every
   tile, so a large cluster links to an anchor in linear time. Only unmatched documents (outside the
   block's largest cluster) are then compared across tiles, and only if they share enough shingles
   with the block to reach the threshold. This skips documents that share only boilerplate.
5. Compute the connected components of the links to get the clusters.

Candidates are never capped and pairs are never materialized: a tile emits one link per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.corpus import (
    alias_passthrough_columns,
    restore_columns,
    select_texts,
)
from touchline.llm.ragged import (
    sizes_to_offsets,
    to_list_array,
    duplicate_mask,
    rebatch_by_text_size,
)
from touchline.llm.sketches import SimilarityConfig, Tile, compute_shingle_sets
from touchline.operators.components import with_component
from touchline.operators.skew import adaptive_skew_join, repartition_and_group
from touchline.storage.scratch import checkpoint

SHINGLES_PER_TILE = 600_000
# Fixed overhead added to each document's shingle count, so documents per tile are bounded too.
DOCUMENT_WEIGHT = 300
NUM_RANDOM_ANCHORS = 6


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per row.

    Rows whose text is null or has no words are never linked and are always kept. The same applies
    to rows with a null `doc_id`, whose `component_id` is null. Rows that share an id count as one
    document, but each appears in the output. The similarity threshold is inclusive.
    """
    texts = select_texts(docs)
    sketches = checkpoint(_compute_sketches(texts, similarity))
    by_digest = sketches.where(col("digest").isNotNull()).groupBy("digest")
    representatives = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in ("n_shingles", "sketch")),
    )
    members = _assign_tiles(
        _build_candidate_blocks(representatives, similarity), tile_shingles
    )
    members = checkpoint(members.join(texts, "doc_id").distinct())

    links = checkpoint(_link_within_tiles(members, similarity))
    unmatched = checkpoint(_find_unmatched_documents(links, members))
    if not unmatched.isEmpty():
        unresolved_blocks = unmatched.select("block").distinct()
        unresolved_members = adaptive_skew_join(
            members.where("NOT anchor"), unresolved_blocks, ["block"], "semi"
        )
        candidates = checkpoint(
            _prune_isolated_documents(unresolved_members, similarity)
        )
        unmatched = unmatched.join(candidates, ["block", "doc_id"], "semi")
        links = links.union(
            _link_strays(candidates, unmatched, similarity, tile_shingles)
        )

    representative_ids = representatives.selectExpr("digest", "doc_id AS original")
    df = adaptive_skew_join(
        sketches.drop("sketch"), representative_ids, ["digest"], "left"
    )
    df = df.withColumn("original", coalesce("original", "doc_id"))
    df = adaptive_skew_join(
        df, _get_component_min_ids(members, links), ["original"], "left"
    )
    component_id = coalesce("least_id", "original")
    return df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    df = alias_passthrough_columns(docs, "doc_id", "text")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    retained = df.where("doc_id IS NOT NULL").join(
        checkpoint(duplicate_ids), "doc_id", "anti"
    )
    deduplicated = (
        retained.withColumn("place", row_number).where("place = 1").drop("place")
    )
    return restore_columns(
        deduplicated.unionByName(df.where("doc_id IS NULL")), docs, "doc_id", "text"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, `sketch` and `digest` (null if the row can't be linked)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            min_hashes = np.concatenate(
                [shingles[: similarity.sketch_size] for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": to_list_array(
                        min_hashes,
                        sizes_to_offsets(np.minimum(sizes, similarity.sketch_size)),
                    ),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, sketch array<long>",
    )
    is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    return sketches.withColumn("digest", when(is_linkable, col("digest")))


def _build_candidate_blocks(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign documents to blocks so every pair that can pass the sketch filter shares a `block`."""
    postings = representatives.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    doc_frequencies = (
        postings.groupBy("value").agg(count("*").alias("holders")).where("holders > 1")
    )
    by_frequency = (
        adaptive_skew_join(postings, doc_frequencies, ["value"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "value"))).alias("shared"),
            F.sum("holders").alias("centrality"),
        )
    )
    # Prefix filter: a pair sharing n values shares one outside each side's n - 1 most frequent.
    sketch_size = similarity.sketch_size
    min_overlap = ceil(
        least("n_shingles", lit(sketch_size))
        * similarity.least_agreement()
        / sketch_size
    )
    prefix = F.slice(
        "shared.value", 1, greatest(size("shared") - min_overlap + 1, lit(0))
    )
    prefix_postings = checkpoint(
        by_frequency.withColumn("value", explode(prefix)).drop("shared")
    )

    block_ids = prefix_postings.groupBy("value").agg(
        F.min("doc_id").alias("block"), count("*").alias("size")
    )
    blocks = adaptive_skew_join(prefix_postings, block_ids.where("size > 1"), ["value"])
    return blocks.select("block", "doc_id", "n_shingles", "centrality").distinct()


def _num_tiles(tile_shingles: int) -> Column:
    return ceil(F.sum(col("n_shingles") + DOCUMENT_WEIGHT) / tile_shingles)


def _tile_indices(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _assign_tiles(blocks: DataFrame, tile_shingles: int) -> DataFrame:
    """Add the block's tile count (`tiles`), the document's `tile`, and an `anchor` flag.

    The anchors are the most central document, often the source of the duplicates, plus a hash-based
    sample, so that a cluster covering much of the block almost certainly contains one.
    """
    anchor_scores = [
        col("centrality"),
        *(xxhash64("doc_id", lit(seed)) for seed in range(NUM_RANDOM_ANCHORS)),
    ]
    anchors = array(
        *(max_by("doc_id", struct(score, "doc_id")) for score in anchor_scores)
    )
    layouts = blocks.groupBy("block").agg(
        _num_tiles(tile_shingles).alias("tiles"), anchors.alias("anchors")
    )
    return adaptive_skew_join(blocks, layouts, ["block"]).select(
        "block",
        "doc_id",
        "n_shingles",
        "tiles",
        pmod(xxhash64("doc_id"), "tiles").alias("tile"),
        array_contains("anchors", col("doc_id")).alias("anchor"),
    )


def _link_within_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    target_tiles = when(col("anchor"), _tile_indices("tiles")).otherwise(array("tile"))
    tiled_docs = members.withColumn("tile", explode(target_tiles))
    tiled_docs = tiled_docs.withColumns({"family": col("doc_id"), "probe": lit(True)})
    return _cluster_tiles(tiled_docs, similarity)


def _find_unmatched_documents(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return documents in multi-tile blocks that are outside the block's largest cluster (`main`).

    Anchors are excluded because they were already compared with every document in their block.
    """
    multi_tile_members = members.where("tiles > 1 AND NOT anchor").select(
        "block", "doc_id", "n_shingles"
    )
    linked = links.join(multi_tile_members, ["block", "doc_id"])
    cluster_sizes = linked.groupBy("block", "family").count()
    largest_cluster = max_by("family", struct("count", "family"))
    main_clusters = cluster_sizes.groupBy("block").agg(largest_cluster.alias("main"))
    return adaptive_skew_join(linked, main_clusters, ["block"]).where("family <> main")


def _prune_isolated_documents(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents with too many unshared shingles to reach the similarity threshold.

    Each block has as many hash buckets as tiles. Every tile shuffles its distinct shingles to their
    buckets, recording the source document (`holder`) of those that occur only once in the tile.
    """

    def bucket_shingles(tile: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(tile["text"], similarity.shingle_words)
        doc_keys = np.repeat(
            tile["holder"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        hashes, first_indices, frequencies = np.unique(
            np.hstack(shingle_sets), return_index=True, return_counts=True
        )
        bucket_ids = hashes % tile["tiles"][0].as_py()
        order, (buckets, sizes) = np.argsort(bucket_ids), np.unique(
            bucket_ids, return_counts=True
        )
        singleton_doc_keys = pa.array(
            doc_keys[first_indices], mask=frequencies > 1
        ).take(order)
        return pa.table(
            {
                "block": pa.repeat(tile["block"][0], len(buckets)),
                "bucket": buckets,
                "hashes": to_list_array(hashes[order], sizes_to_offsets(sizes)),
                "holders": to_list_array(singleton_doc_keys, sizes_to_offsets(sizes)),
            }
        )

    members = members.withColumn("holder", xxhash64("doc_id", "text"))
    packets = repartition_and_group(members, ["block", "tile"]).applyInArrow(
        bucket_shingles,
        "block long, bucket long, hashes array<long>, holders array<long>",
    )
    unshared_counts = packets.groupBy("block", "bucket").applyInArrow(
        _count_unshared_shingles, "block long, holder long, unshared long"
    )
    unshared_counts = unshared_counts.groupBy("block", "holder").agg(
        F.sum("unshared").alias("unshared")
    )
    n_shared = col("n_shingles") - zeroifnull("unshared")
    with_counts = members.join(unshared_counts, ["block", "holder"], "left")
    return with_counts.where(similarity.reached(n_shared, col("n_shingles"))).drop(
        "holder", "unshared"
    )


def _count_unshared_shingles(packets: pa.Table) -> pa.Table:
    hashes, doc_keys = (
        packets[name].combine_chunks().flatten() for name in ("hashes", "holders")
    )
    distinct_keys, unshared_counts = (
        doc_keys.filter(~duplicate_mask(hashes.to_numpy())).value_counts().flatten()
    )
    block = pa.repeat(packets["block"][0], len(distinct_keys))
    return pa.table(
        {"block": block, "holder": distinct_keys, "unshared": unshared_counts}
    ).drop_null()


def _link_strays(
    members: DataFrame,
    strays: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Compare unmatched documents with every tile of their block, in groups of bounded size."""
    layouts = strays.groupBy("block", "main").agg(
        _num_tiles(tile_shingles).alias("flocks")
    )
    df = adaptive_skew_join(members, layouts, ["block"]).join(
        strays.select("block", "doc_id", "family"), ["block", "doc_id"], "left"
    )
    probe_group = when(col("family").isNotNull(), pmod(xxhash64("doc_id"), "flocks"))
    build_keys = transform(_tile_indices("flocks"), lambda group: array(group, "tile"))
    probe_keys = transform(
        _tile_indices("tiles"), lambda tile: array(probe_group, tile)
    )
    tile_keys = when(probe_group.isNull(), build_keys).otherwise(
        array_union(build_keys, probe_keys)
    )
    tiled_docs = df.withColumn("tile", explode(tile_keys)).withColumns(
        {
            "probe": probe_group.eqNullSafe(col("tile")[0]),
            "family": coalesce("family", "main"),
        }
    )
    return _cluster_tiles(tiled_docs, similarity)


def _cluster_tiles(tiled_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster each tile and return each row's label (`family`), preferring an anchor's label."""

    def cluster_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "descending"), ("doc_id", "ascending")])
        tile = Tile(
            compute_shingle_sets(table["text"], similarity.shingle_words), similarity
        )
        initial_labels = table["family"].to_numpy()
        merged_labels = tile.link(
            initial_labels, np.flatnonzero(table["probe"].to_numpy())
        )
        _, first_indices, inverse = np.unique(
            merged_labels, return_index=True, return_inverse=True
        )
        return table.select(["block", "doc_id"]).append_column(
            "family", [initial_labels[first_indices][inverse]]
        )

    df = tiled_docs.select(
        "block", "tile", "doc_id", "anchor", "family", "probe", "text"
    )
    tiles = repartition_and_group(df, ["block", "tile"])
    return tiles.applyInArrow(cluster_tile, "block long, doc_id long, family long")


def _get_component_min_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """Map each compared document (`original`) to its component's minimum id (`least_id`)."""
    vertices = members.select(col("doc_id").alias("original")).distinct()
    labelled = with_component(
        vertices, "original", links.selectExpr("doc_id AS a", "family AS b")
    )
    min_ids = labelled.groupBy("component").agg(F.min("original").alias("least_id"))
    return adaptive_skew_join(labelled, min_ids, ["component"]).drop("component")
