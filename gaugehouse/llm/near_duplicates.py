"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are first deduplicated to one representative. Each tree of
the forest sorts the signatures from a different starting symbol, and documents that share a long
prefix are candidates. Candidates are verified against their full shingle sets in groups of bounded
size, and each task emits only a spanning set of edges for a group's connected components.

1. Each sorted order is split into regions. Small prefix buckets stay whole, while large ones are
   split further, between the adjacent rows with the shortest common prefix. Each region of an
   oversized bucket also includes the bucket's hub, its most representative document. This
   connects nearly all duplicates in linear work, however many there are.
2. A split may separate two matching documents. So wherever a bucket still spans several
   components, documents outside the largest component are compared with all the rest, in tiles.
   Documents with too many exclusive shingles to match anything are pruned beforehand.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    splitmix64,
    element_row_indices,
    ragged_to_arrow,
    row_sums,
    split_batches_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.shingles import Similarity, compute_digests, minhash
from gaugehouse.llm.tasks import Batches, materialize_in_small_batches
from gaugehouse.operators.components import contract_to_stars
from gaugehouse.operators.joins import broadcast_if_small, hint_shuffle_join
from gaugehouse.sources.workspace import materialize

_SYMBOL_BYTES = 2
_REGIONS_PER_DOCUMENT = 2
# Each document counts as at least this many shingles, which also caps the documents per tile.
_MIN_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class LshForestConfig:
    """Parameters of the LSH forest.

    Two documents are always compared, or otherwise connected, if they share a prefix of
    ``min_depth`` symbols in ``min_trees`` of the ``trees``. The other fields only control how work
    is partitioned: regions are split on prefixes of up to ``max_depth`` symbols to fit
    ``region_size`` documents, and each side of a tile holds up to ``tile_shingles`` shingles.
    """

    trees: int = 48
    min_depth: int = 5
    min_trees: int = 3
    max_depth: int = 16
    region_size: int = 64
    tile_shingles: int = 1 << 18

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability for a pair of this similarity (2e-6 at 0.8)."""
        collision_prob = similarity**self.min_depth
        return sum(
            comb(self.trees, hits)
            * collision_prob**hits
            * (1 - collision_prob) ** (self.trees - hits)
            for hits in range(self.min_trees)
        )

    def path(self, tree: Column, depth: int) -> Column:
        """Return the signature's prefix of ``depth`` symbols for the given tree."""
        start = tree * self.min_depth * _SYMBOL_BYTES + 1
        return F.substring("signature", start, depth * _SYMBOL_BYTES)

    @property
    def symbols(self) -> int:
        """The signature length. Beyond ``min_depth``, a tree reuses the next trees' symbols."""
        return (self.trees - 1) * self.min_depth + self.max_depth


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the row has that id) for each row. Words are split on ASCII whitespace, with
    A to Z lower-cased, and a text shorter than the shingle size forms a single shingle.

    Rows with a null or blank text, or a null id, match nothing and are kept.
    Duplicate rows get the same result. Ids must otherwise be unique.
    """
    if forest.miss_chance(similarity.percent / 100) > 0.01:
        raise ValueError("the forest would miss links: add trees or lower min_depth")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = materialize_in_small_batches(
        _compute_signatures(docs, similarity, forest), "signatures"
    )
    distinct = (
        signatures.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("digest", "first.*")
    )
    distinct = materialize(distinct, "distinct-sets")
    candidates = materialize(_find_candidates(distinct, forest), "candidates")
    texts = docs.join(
        broadcast_if_small(_materialize_ids(candidates)), "doc_id", "left_semi"
    )
    texts = materialize(texts.distinct(), "candidate-texts", compression="zstd")

    region_edges = contract_to_stars(
        _confirm(_assign_regions(candidates, forest), texts, similarity)
    )
    candidates = _relabel_components(
        candidates.withColumn("component", F.col("doc_id")), region_edges
    )
    tiles = _assign_tiles(
        _find_unresolved_docs(candidates, texts, similarity, forest), forest
    )
    tile_edges = contract_to_stars(_confirm(tiles, texts, similarity))

    labels = distinct.select("digest", F.col("doc_id").alias("component"))
    labels = materialize(
        _relabel_components(_relabel_components(labels, region_edges), tile_edges),
        "classes",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signatures.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged.

    Rows with the same id and text are deduplicated. Different texts with the same id count as
    parts of one document: all are kept, unless any is a near-duplicate of an earlier document.
    """
    dropped = find_near_duplicates(docs, similarity, forest).filter("NOT kept")
    retained = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(_materialize_ids(dropped.distinct())), "doc_id", "left_anti"
    )
    duplicate_ids = (
        docs.dropna(subset="doc_id").groupBy("doc_id").count().filter("count > 1")
    )
    duplicate_ids = broadcast_if_small(_materialize_ids(duplicate_ids))
    if not duplicate_ids.isEmpty():
        deduplicated = (
            retained.join(duplicate_ids, "doc_id", "left_semi")
            .withColumn("digest", F.sha2(F.col("row.text").cast("string"), 256))
            .dropDuplicates(["doc_id", "digest"])
            .drop("digest")
        )
        retained = retained.join(duplicate_ids, "doc_id", "left_anti").union(
            deduplicated
        )
    return retained.select("row.*")


def region_bounds(lcp: np.ndarray, min_depth: int, region_size: int) -> np.ndarray:
    """Split sorted rows into regions, given the longest common prefix (LCP) of adjacent rows.

    Rows that share fewer than ``min_depth`` symbols are always separated. An oversized region is
    split at the shortest common prefix in its middle half, to avoid singleton regions.
    """
    bounds = np.flatnonzero(np.concatenate([[True], lcp < min_depth, [True]]))
    while len(oversized := np.flatnonzero(np.diff(bounds) > region_size)):
        splits = []
        for start, stop in zip(bounds[oversized], bounds[oversized + 1]):
            margin = max((stop - start) // 4, 1)
            positions = np.arange(start + margin, stop - margin + 1)
            splits.append(
                positions[
                    np.lexsort((abs(2 * positions - start - stop), lcp[positions - 1]))[
                        0
                    ]
                ]
            )
        bounds = np.insert(bounds, oversized + 1, splits)
    return bounds


def _materialize_ids(rows: DataFrame) -> DataFrame:
    return materialize(rows.select("doc_id"), "ids")


def _compute_signatures(
    docs: DataFrame, similarity: Similarity, forest: LshForestConfig
) -> DataFrame:
    num_symbols = forest.symbols

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            shingles, bounds = similarity.sets(batch["text"])
            signatures = minhash(shingles, bounds, num_symbols)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(bounds),
                    "digest": compute_digests(shingles, bounds),
                    "signature": ragged_to_arrow(
                        signatures.ravel(), np.arange(len(bounds)) * num_symbols
                    ),
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _find_candidates(distinct: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Keep documents that share a bucket (``root``, the shortest prefix) in enough trees."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    bucket_key = F.xxhash64("tree", forest.path(F.col("tree"), forest.min_depth))
    doc_buckets = distinct.withColumn("tree", tree).select(
        "doc_id", "tree", bucket_key.alias("root")
    )
    shared_buckets = (
        doc_buckets.groupBy("root").agg(F.count("*").alias("size")).filter("size > 1")
    )
    colliding_docs = (
        doc_buckets.join(
            broadcast_if_small(materialize(shared_buckets, "roots")), "root"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("size", "tree", "root")), False).alias(
                "roots"
            ),
            F.sum("size").alias("company"),
        )
        .filter(F.size("roots") >= forest.min_trees)
    )
    return colliding_docs.join(distinct.drop("digest"), "doc_id")


def _assign_regions(candidates: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Group each document with its neighbours in the trees where its buckets are largest."""
    min_depth = forest.min_depth
    max_depth = forest.max_depth
    region_size = forest.region_size

    def split_into_regions(batches: Batches) -> Batches:
        for batch in batches:
            paths = arrow_to_ragged(batch["path"], np.uint16)[0].reshape(-1, max_depth)
            tree = batch["tree"].to_numpy()
            ids = batch["doc_id"].to_numpy()
            matches = (paths[1:] == paths[:-1]) & (tree[1:] == tree[:-1])[:, None]
            bounds = region_bounds(
                matches.cumprod(axis=1).sum(axis=1), min_depth, region_size
            )
            region = element_row_indices(bounds)
            # Key each region by a hash of its members to deduplicate regions across trees.
            region_keys = row_sums(splitmix64(ids), bounds).astype(np.int64)
            members = pa.record_batch({"group": region_keys[region], "doc_id": ids})
            yield members.filter(np.diff(bounds)[region] > 1)
            yield members.set_column(1, "doc_id", batch["hub"]).drop_null()

    hubs = (
        candidates.select("doc_id", "company", F.inline("roots"))
        .filter(F.col("size") > region_size)
        .groupBy("root")
        .agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("hub"))
    )
    sort_keys = "tree", "path", F.xxhash64("tree", "doc_id")
    return (
        candidates.select("*", F.inline(F.slice("roots", 1, _REGIONS_PER_DOCUMENT)))
        .withColumn("path", forest.path(F.col("tree"), max_depth))
        .join(broadcast_if_small(materialize(hubs, "hubs")), "root", "left")
        .select("tree", "path", "doc_id", "hub")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_into_regions, "group long, doc_id long")
        .distinct()
        .withColumn("component", F.col("doc_id"))
    )


def _confirm(members: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the texts within each ``group`` and return edges between matching components."""

    def find_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("component")
        high = group["component"].to_numpy()
        low = high[similarity.components(group["text"].combine_chunks())]
        return pa.table({"high": high[high != low], "low": low[high != low]})

    members = broadcast_if_small(materialize(members, "group-members"))
    rows = texts.join(members, "doc_id").select("group", "component", "text")
    # Group sizes are skewed, so range partitioning balances tasks better than hash partitioning.
    groups = rows.repartitionByRange(_num_shuffle_partitions(rows), "group").groupBy(
        "group"
    )
    return groups.applyInArrow(find_edges, "high long, low long")


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _relabel_components(rows: DataFrame, star_edges: DataFrame) -> DataFrame:
    star_edges = broadcast_if_small(star_edges).withColumnRenamed("high", "component")
    joined = rows.join(star_edges, "component", "left")
    return joined.withColumn("component", F.coalesce("low", "component")).drop("low")


def _find_unresolved_docs(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    forest: LshForestConfig,
) -> DataFrame:
    """Find documents that may still match another component, with one row per block (``crowd``).

    The blocking key is the smallest component id in a bucket. The buckets of one near-duplicate
    cluster mostly share that key, so its documents are compared once rather than once per tree.
    """
    doc_buckets = candidates.withColumn("root", F.explode("roots.root"))
    mixed_buckets = (
        doc_buckets.groupBy("root")
        .agg(F.min("component").alias("crowd"), F.max("component").alias("highest"))
        .filter("crowd < highest")
    )
    unresolved = (
        hint_shuffle_join(doc_buckets)
        .join(broadcast_if_small(materialize(mixed_buckets, "mixed-roots")), "root")
        .groupBy("doc_id", "component", "n_shingles")
        .agg(F.collect_set("crowd").alias("crowds"), F.count("*").alias("trees"))
        .filter(F.col("trees") >= forest.min_trees)
    )
    unresolved = materialize(unresolved, "unsettled")
    texts = texts.join(broadcast_if_small(unresolved), "doc_id", "left_semi")
    exclusive_counts = _count_exclusive_shingles(texts, similarity)
    members = unresolved.join(exclusive_counts, "doc_id", "left").fillna(0, "own")
    members = members.withColumn("crowd", F.explode("crowds")).drop("crowds", "trees")
    return _filter_linkable(materialize(members, "crowd-members"), similarity)


def _filter_linkable(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Prune block members with too many exclusive shingles to reach the similarity threshold.

    A pair's intersection holds at most a document's non-exclusive shingles, while the union holds
    its exclusive shingles and all of the partner's. So the smaller document of a match could also
    match one of its own size, and every document needs such a partner that is small enough.
    """
    size = F.col("n_shingles")
    num_exclusive = F.col("own")

    def can_match(partner_size: Column) -> Column:
        union_size = num_exclusive + F.greatest(partner_size, size - num_exclusive)
        return 100 * (size - num_exclusive) >= similarity.percent * union_size

    min_sizes = (
        members.filter(can_match(size)).groupBy("crowd").agg(F.min(size).alias("least"))
    )
    min_sizes = broadcast_if_small(materialize(min_sizes, "partners"))
    return members.join(min_sizes, "crowd").filter(can_match(F.col("least")))


def _count_exclusive_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count each document's shingles that occur in no other document."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 8 << 20):
            shingles, bounds = similarity.sets(batch["text"])
            shingles = shingles.view(np.int64)
            distinct, first_index, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(element_row_indices(bounds)[first_index])
            yield pa.record_batch({"shingle": distinct, "doc_id": doc_ids, "n": counts})

    return (
        texts.mapInArrow(count_shingles, "shingle long, doc_id long, n long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("n").alias("n"))
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )


def _assign_tiles(members: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Tile each block's comparisons: documents outside its largest component against all members.

    Tiles are sized so that a block has about one per shuffle partition.
    """
    members = members.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_WEIGHT))
    )
    outside_weight = F.sum("weight") - F.max("weight")
    tile_size = F.sqrt(
        outside_weight / _num_shuffle_partitions(members) * F.sum("weight")
    )
    tile_size = F.greatest(tile_size, F.lit(forest.region_size * _MIN_DOCUMENT_WEIGHT))
    tile_size = F.least(tile_size, F.lit(forest.tile_shingles))
    blocks = (
        members.groupBy("crowd", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            F.ceil(outside_weight / tile_size).alias("rows"),
            F.ceil(F.sum("weight") / tile_size).alias("columns"),
        )
        .filter("rows > 0")
    )

    def hash_index(axis: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), axis)

    def all_indices(axis: str) -> Column:
        return F.sequence(F.lit(0), F.col(axis) - 1)

    column_tiles = F.transform(
        all_indices("rows"), lambda row: F.xxhash64("crowd", row, hash_index("columns"))
    )
    row_tiles = F.transform(
        all_indices("columns"),
        lambda column: F.xxhash64("crowd", hash_index("rows"), column),
    )
    is_outside = F.col("component") != F.col("largest")
    group = F.explode(
        F.when(is_outside, F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    ).alias("group")
    blocks = broadcast_if_small(materialize(blocks, "crowds"))
    return members.join(blocks, "crowd").select("doc_id", "component", group)
