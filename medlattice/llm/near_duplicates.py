"""A Jaccard similarity self-join over word n-grams, and near-duplicate removal built on it.

Identical texts are first deduplicated into one node. Nodes are shuffled on their MinHash band hashes, and those that
share a bucket are compared on their full n-gram sets. Bucket size is not capped: a large bucket is split into blocks,
and each pair of blocks forms a tile that one task compares. A tile emits link counts and a spanning forest instead of
pairs, so a large cluster never produces a quadratic number of rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm import tiles
from medlattice.llm.banding import LshBanding
from medlattice.llm.components import connected_components
from medlattice.llm.documents import text_or_empty
from medlattice.llm.shingles import band_hashes, shingle_set
from medlattice.operators.grouping import with_group_aggregates
from medlattice.sources.scratch import materialize

_NUM_SALTS = 4096
_MAX_HUGE_BUCKETS = 5_000
# Buckets up to this fraction of a block can share a tile. With at most one bucket per band, it stays a few blocks large.
_SHARED_TILE_LOAD = 0.125


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``ngram``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability; pairs below it are never reported. ``block_texts`` and ``block_bytes`` set the block size and only
    affect performance.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 400
    block_bytes: int = 4_000_000

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` and ``n_links``, the number of other rows similar to it.

    A class is a connected component, identified by its smallest id, which is null only if all its ids are null. Exact
    duplicates and repeated rows count as links. Texts shorter than an n-gram link only to texts with the same words,
    and null, empty and blank texts form one class.

    In a very large cluster, the most similar texts are shown to form a clique from their distances to one pivot, in
    linear time. Only the remaining texts are compared with every member of their buckets.
    """
    corpus = _CorpusTables(docs, similarity)
    cliques = corpus.cliques()
    links = corpus.links(_build_unresolved_tiles(corpus.members, cliques)).unionByName(
        cliques
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    texts = corpus.with_classes(connected_components(links)).join(
        link_counts, "node", "left"
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    salted = texts.select(
        "key.digest",
        F.explode("salts").alias("salt"),
        "class_id",
        n_links.alias("n_links"),
    )
    return corpus.rows.join(salted, ["digest", "salt"]).select(
        "doc_id", "class_id", "n_links"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``jaccard_join`` links between distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    Each text is identified by the smallest id among its duplicates. The smaller id of a pair comes first, nulls last.
    """
    corpus = _CorpusTables(docs, similarity)
    all_tiles = corpus.members.selectExpr(
        "*", "sequence(0, blocks - 1) AS partners", "node AS root"
    )
    pairs = corpus.compare(all_tiles, tiles.tile_pairs, tiles.PAIRS_SCHEMA)
    id_lookup = corpus.texts.select("node", "key.doc_id")
    sorted_ids = F.array_sort(F.array("doc_id", "other_id"))
    doc_pairs = pairs.join(id_lookup, "node").join(
        id_lookup.toDF("other", "other_id"), "other"
    )
    return doc_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` class, with all its columns, choosing the smallest id.

    Only class membership is needed, so even the less similar texts in a very large cluster take linear time. Texts are
    first compared within each block, which already connects such a cluster because each band assigns blocks
    differently. Cross-block comparisons then run only for texts outside their bucket's largest class.
    """
    corpus = _CorpusTables(docs, similarity)
    within_blocks = corpus.members.selectExpr(
        "*", "array(block) AS partners", "node AS root"
    )
    components = connected_components(corpus.links(within_blocks))
    split_members = corpus.members.filter("blocks > 1")
    if not split_members.isEmpty():
        links = corpus.links(_build_unresolved_tiles(split_members, components))
        components = connected_components(components.unionByName(links.drop("n_links")))
    canonical_keys = corpus.with_classes(components).filter("leads").select("key")
    return (
        _deduplicate_by_key(docs, F.struct("*").alias("row"))
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


class _CorpusTables:
    """Materialized intermediate tables for the similarity join.

    ``rows`` has one row per document and ``texts`` one per node. ``members`` lists the nodes of each candidate
    bucket, and ``sets`` holds the n-grams of only those nodes.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        signatures = docs.select(
            "doc_id",
            _digest(),
            F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), F.lit(_NUM_SALTS)
            ).alias("salt"),
            F.octet_length(text_or_empty()).alias("bytes"),
            band_hashes(text_or_empty(), similarity.ngram, similarity.banding).alias(
                "bands"
            ),
        )
        self.rows = materialize(signatures, "signatures")
        # The fraction of a block that a text fills, stored as a decimal so that sums are order-independent.
        load = F.greatest(
            F.first("bytes") / similarity.block_bytes, F.lit(1 / similarity.block_texts)
        )
        texts = self.rows.groupBy("digest").agg(
            F.struct(F.min("doc_id").alias("doc_id"), "digest").alias("key"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
            F.first("bands").alias("bands"),
            load.cast("decimal(16,6)").alias("load"),
        )
        self.texts = materialize(
            texts.drop("digest").withColumn("node", F.monotonically_increasing_id()),
            "texts",
        )
        self.members = materialize(_bucket_members(self.texts), "buckets")
        candidates = self.texts.join(
            materialize(self.members.select("node").distinct(), "candidates"), "node"
        )
        candidate_texts = _deduplicate_by_key(docs, text_or_empty().alias("text")).join(
            candidates, "key"
        )
        shingles = shingle_set(F.col("text"), similarity.ngram).alias("shingles")
        self.sets = materialize(
            candidate_texts.select("node", "copies", "bands", shingles), "shingles"
        )

    def compare(
        self,
        members: DataFrame,
        tile_fn: Callable[[pa.Table, float], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compare each member's ``block`` with each of its ``partners``, skipping pairs with the same ``root``."""
        threshold = self.similarity.threshold
        assignments = members.repartition("node").groupBy(
            "node", "venue", "root", "block", "partners"
        )
        assignments = assignments.agg(F.collect_list("band").alias("own_bands")).join(
            self.sets, "node"
        )
        assignments = assignments.select("*", F.explode("partners").alias("partner"))
        tile_keys = {
            "left": F.least("block", "partner"),
            "right": F.greatest("block", "partner"),
        }
        grouped = (
            assignments.withColumns(tile_keys)
            .drop("partners", "partner")
            .groupBy("venue", *tile_keys)
        )
        return grouped.applyInArrow(lambda tile: tile_fn(tile, threshold), schema)

    def links(self, members: DataFrame) -> DataFrame:
        return materialize(
            self.compare(members, tiles.tile_links, tiles.LINKS_SCHEMA), "links"
        )

    def cliques(self) -> DataFrame:
        """Return links, in the tile output schema, among texts so close to one pivot that all pairs must be similar.

        Each text in a multi-block bucket is compared with the majority set of its largest bucket. The buckets of a
        cluster usually have the same majority set, so the cluster forms a single clique.
        """
        split_members = materialize(self.members.filter("blocks > 1"), "buckets")
        block_keys = ["bucket", "band", "block"]
        first_blocks = (
            split_members.filter("block = 0")
            .join(self.sets, "node")
            .select(*block_keys, "blocks", "shingles")
        )
        pivots = (
            first_blocks.groupBy("bucket", "band")
            .applyInArrow(
                tiles.majority_set,
                "bucket bigint, band int, blocks bigint, pivot binary",
            )
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        )
        largest = split_members.groupBy("node").agg(
            F.max_by(F.struct(*block_keys), F.struct("blocks", "band")).alias("place")
        )
        lower_bound = F.arrow_udf(tiles.mutual_floor, "double")("shingles", "pivot")
        scored = (
            largest.select("node", "place.*")
            .join(self.sets, "node")
            .join(pivots, block_keys)
        )
        scored = scored.select(
            "node",
            "copies",
            F.xxhash64("pivot").alias("pivot"),
            lower_bound.alias("floor"),
        )
        near_pivot = materialize(scored, "cliques").filter(
            F.col("floor") >= self.similarity.threshold
        )
        aggregates = [F.min("node").alias("root"), F.sum("copies").alias("total")]
        cliques = with_group_aggregates(
            near_pivot, ["pivot"], aggregates, spread_by="node", having=F.lit(True)
        )
        return materialize(
            cliques.selectExpr("node", "root", "total - copies AS n_links"), "cliques"
        )

    def with_classes(self, components: DataFrame) -> DataFrame:
        """Return the texts with their ``class_id`` and a ``leads`` flag marking each class's canonical text."""
        nodes = components.unionByName(
            components.select(F.col("root").alias("node"), "root").distinct()
        )
        linked = nodes.join(self.texts.select("node", "key"), "node")
        min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key")).alias(
            "leader"
        )
        canonical = with_group_aggregates(
            linked, ["root"], [min_key], spread_by="node", having=F.lit(True)
        )
        canonical_key = F.coalesce("leader", "key")
        class_cols = {
            "class_id": canonical_key["doc_id"],
            "leads": canonical_key == F.col("key"),
        }
        return self.texts.join(
            canonical.select("node", "leader"), "node", "left"
        ).withColumns(class_cols)


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _deduplicate_by_key(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select(
        F.struct("doc_id", _digest()).alias("key"), content
    ).dropDuplicates(["key"])


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, each assigned a ``block`` out of the bucket's ``blocks``.

    Near-duplicates collide in most bands. Among buckets with identical members, only the first can yield a new pair.
    Small buckets with the same minimum node share a shuffle key, ``venue``, so their sets are shuffled to it only once.
    """
    members = texts.select(
        "node", "load", F.posexplode("bands").alias("band", "bucket")
    )
    fingerprints = [
        F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"roll_{seed}")
        for seed in range(2)
    ]
    load = F.sum("load")
    shuffle_key = (
        F.when(load <= _SHARED_TILE_LOAD, F.min("node"))
        .otherwise(F.col("bucket"))
        .alias("venue")
    )
    layout = F.struct(
        "band", "bucket", shuffle_key, _num_blocks(load).alias("blocks")
    ).alias("layout")
    buckets = (
        members.groupBy("bucket", "band")
        .agg(F.count("*").alias("size"), layout, *fingerprints)
        .filter("size > 1")
        .groupBy("roll_0", "roll_1")
        .agg(F.min("layout").alias("layout"))
    )
    buckets = materialize(buckets.select("layout.*"), "buckets")
    return _join_buckets(members, buckets, F.col("blocks")).withColumn(
        "block", _assign_block("blocks")
    )


def _join_buckets(members: DataFrame, buckets: DataFrame, blocks: Column) -> DataFrame:
    """Join members to their buckets without sending all members of a skewed bucket to one task.

    A bucket is skewed if it holds more than ``1 / _MAX_HUGE_BUCKETS`` of all ``blocks``, so there are fewer than
    ``_MAX_HUGE_BUCKETS`` of them. They are broadcast, and only the members of the other buckets are shuffled.
    """
    (total_blocks,) = buckets.agg(F.zeroifnull(F.sum(blocks))).first()
    skewed_buckets = (
        buckets.filter(blocks > max(1, total_blocks / _MAX_HUGE_BUCKETS))
        .select("bucket")
        .collect()
    )
    is_skewed = F.col("bucket").isin([row.bucket for row in skewed_buckets])
    join_keys = ["bucket", "band"]
    broadcast_joined = members.filter(is_skewed).join(
        F.broadcast(buckets.filter(is_skewed)), join_keys
    )
    return broadcast_joined.unionByName(
        members.filter(~is_skewed).join(buckets, join_keys)
    )


def _num_blocks(load: Column) -> Column:
    return F.ceil(load).cast("bigint")


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node", "band"), F.col(blocks))


def _build_unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Drop buckets whose nodes all share one ``root``, and reassign blocks in the remaining multi-block buckets.

    Outliers (nodes outside the bucket's largest class) take the first blocks and are compared with every block. Nodes
    in the largest class take the remaining blocks and are compared only with the outliers.
    """
    members = members.join(roots.select("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    class_loads = members.groupBy("bucket", "band", "root").agg(
        F.sum("load").alias("load")
    )
    buckets = class_loads.groupBy("bucket", "band").agg(
        F.max_by("root", F.struct("load", "root")).alias("main"),
        _num_blocks(F.max("load")).alias("main_blocks"),
        _num_blocks(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    is_unsplit = F.col("blocks") == 1
    is_outlier = F.col("root") != F.col("main")
    outlier_blocks = F.col("stray_blocks")
    block = (
        F.when(is_unsplit, 0)
        .when(is_outlier, _assign_block("stray_blocks"))
        .otherwise(outlier_blocks + _assign_block("main_blocks"))
    )
    n_partners = (
        F.when(is_unsplit, 1)
        .when(is_outlier, outlier_blocks + F.col("main_blocks"))
        .otherwise(outlier_blocks)
    )
    unresolved = _join_buckets(
        members,
        materialize(buckets.filter(outlier_blocks > 0), "buckets"),
        outlier_blocks + F.col("main_blocks"),
    )
    return unresolved.withColumns(
        {"block": block, "partners": F.sequence(F.lit(0), n_partners - 1)}
    )
