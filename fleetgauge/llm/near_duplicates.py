"""Group near-duplicate documents by SuperMinHash banding, verification and union-find.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. The rest are hashed into one LSH bucket per band. Candidate pairs are never materialised. Instead,
   documents that share buckets are partitioned into bounded chunks, and a task compares the full
   sets of one chunk. Each chunk also gets a pivot from its largest buckets, which connects the
   chunks of a very large group.
3. Only buckets that still span several components and chunks are compared across chunks, and only
   where the set sizes allow a match. Large buckets of similar documents, such as pages from one
   template, are pruned by counting the shingles exclusive to each member.

So every pair that shares a bucket is verified, pruned or already connected. No bucket is capped.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import arrays
from fleetgauge.llm.superminhash import Banding, shingle_sets
from fleetgauge.llm.texts import Texts, map_texts, deduplicate_by_key
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import with_group_aggregates
from fleetgauge.sources.workspace import checkpointed, staged

CHUNK_SHINGLES = 1 << 18
# Fixed per-document overhead, added to its shingle count when sizing chunks.
_DOCUMENT_WEIGHT = 64
# Above this many chunks per bucket, counting shingles is cheaper than comparing chunks pairwise.
_CROWD_CHUNKS = 16


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    false_negative_rate: float = 1e-5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each document's integer key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents match if the Jaccard similarity of their word shingles is at least ``percent``.
    Banding misses a match at that threshold with probability ``false_negative_rate``, and closer
    matches far less often. ``component_id`` is the smallest key in the connected component, and that
    document is marked ``kept``.

    A text that is null or has no words matches nothing. Rows with a null key are dropped. Rows that
    share a key are one document, with the matches of all their texts and the size of the largest.
    Other columns are ignored, and an empty input returns no rows.
    """
    banding = Banding.for_threshold(percent / 100, false_negative_rate)
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    sketch_fn = partial(_compute_sketches, words=shingle_words, banding=banding)
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = staged(map_texts(texts, ["id"], "text", sketch_fn, schema))
    non_empty = sketches.filter(F.col("n_shingles") > 0)

    members = staged(_candidate_bucket_members(non_empty))
    sets = staged(_candidate_sets(texts, members, shingle_words))
    doc_chunks = checkpointed(
        _assign_chunks(sets.drop("shingles"), F.col("family"), chunk_shingles)
    )
    edges = _verify(_intra_chunk_assignments(doc_chunks), sets, percent)
    roots = connected_components(staged(edges.union(_exact_duplicate_edges(non_empty))))

    labelled = doc_chunks.join(roots.toDF("id", "root"), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("root", "id"))
    unresolved = checkpointed(
        _unresolved_bucket_members(members.select("bucket", "id").join(labelled, "id"))
    )
    if max_bucket_weight := unresolved.agg(F.max("bucket_weight")).first()[0]:
        if max_bucket_weight > _CROWD_CHUNKS * chunk_shingles:
            unresolved = checkpointed(_with_exclusive_shingle_counts(unresolved, sets))
        assignments = _cross_chunk_assignments(unresolved, chunk_shingles, percent)
        edges = staged(_verify(assignments, sets, percent))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))

    component = F.coalesce("root", "id")
    return (
        sketches.groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(roots.toDF("id", "root"), "id", "left")
        .select("id", "n_shingles", component, component == F.col("id"))
        .toDF(key, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per group from :func:`near_duplicate_groups`."""
    canonical_ids = (
        near_duplicate_groups(docs, key, text, **options)
        .filter("kept")
        .select(key)
        .toDF("id")
    )
    return (
        deduplicate_by_key(docs, key, text)
        .join(canonical_ids, "id", "left_semi")
        .select("row.*")
    )


def _compute_sketches(texts: Texts, words: int, banding: Banding) -> list:
    shingles, offsets = shingle_sets(texts, words)
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(offsets)
    ]
    buckets = arrays.matrix_to_lists(banding.buckets(shingles, offsets))
    return [np.diff(offsets), pa.array(digests, pa.binary()), buckets]


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest id with the same shingle set."""
    id_bounds = F.min("id").alias("root"), F.max("id").alias("last")
    digests = sketches.select("digest", "id")
    has_duplicates = F.col("root") != F.col("last")
    duplicates = with_group_aggregates(
        digests, "digest", *id_bounds, spread_by="id", having=has_duplicates
    )
    return duplicates.select("id", "root").filter("id != root")


def _candidate_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of buckets with several distinct sets, plus each bucket's min id and random pivot."""
    distinct = sketches.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("buckets").alias("of")
    )
    return with_group_aggregates(
        distinct.select(F.explode("of").alias("bucket"), "id"),
        "bucket",
        F.count("*").alias("size"),
        F.min("id").alias("least"),
        F.min_by("id", F.xxhash64("bucket", "id")).alias("pivot"),
        spread_by="id",
        having=F.col("size") > 1,
    )


def _candidate_sets(texts: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Compute the full shingle sets of the bucket members.

    ``family`` is the smallest id in any of a document's buckets, and is usually shared by its near
    duplicates. ``guest`` is the pivot of its largest bucket.
    """

    def compute_shingles(texts: Texts) -> list:
        hashes, offsets = shingle_sets(texts, words)
        return [
            np.diff(offsets) + _DOCUMENT_WEIGHT,
            arrays.to_lists(hashes.view(np.int64), offsets),
        ]

    candidates = members.groupBy("id").agg(
        F.min("least").alias("family"),
        F.max(F.struct("size", "pivot"))["pivot"].alias("guest"),
    )
    candidate_texts = texts.join(candidates, "id").distinct()
    schema = "weight bigint, shingles array<bigint>"
    return map_texts(
        candidate_texts, ["id", "family", "guest"], "text", compute_shingles, schema
    )


def _assign_chunks(docs: DataFrame, group_key: Column, max_weight: int) -> DataFrame:
    """Assign one ``chunk`` per ``group_key``, splitting groups that exceed ``max_weight``."""
    keyed = docs.withColumn("together", group_key)
    num_chunks = F.ceil(F.sum("weight") / max_weight).alias("pieces")
    sized = with_group_aggregates(keyed, "together", num_chunks, spread_by="id")
    chunk = F.xxhash64("together", F.pmod(F.xxhash64("id"), "pieces"))
    return sized.select(*docs.columns, chunk.alias("chunk"))


def _intra_chunk_assignments(doc_chunks: DataFrame) -> DataFrame:
    assignments = doc_chunks.select(
        F.col("chunk").alias("tile"), F.explode(F.array("id", "guest")).alias("id")
    )
    return assignments.distinct().withColumn("component", F.col("id"))


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that may contain a pair that is neither compared nor connected."""
    spans_chunks, spans_components = (
        F.min(name) != F.max(name) for name in ("chunk", "component")
    )
    aggregates = (spans_chunks & spans_components).alias("is_open"), F.sum(
        "weight"
    ).alias("bucket_weight")
    rows = with_group_aggregates(
        members, "bucket", *aggregates, spread_by="id", having=F.col("is_open")
    )
    exclusive_count = F.lit(0).alias("private")
    return rows.select(
        "bucket",
        "bucket_weight",
        "id",
        "family",
        "component",
        "weight",
        exclusive_count,
    )


def _with_exclusive_shingle_counts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Set ``private`` to the number of each member's shingles that no other member has."""
    member_sets = sets.join(members.select("id").distinct(), "id").withColumn(
        "set", F.xxhash64("shingles")
    )
    exclusive_shingles = (
        member_sets.select("set", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set").alias("set"), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    set_counts = member_sets.select("id", "set").join(
        exclusive_shingles.groupBy("set").count(), "set", "left"
    )
    exclusive_counts = set_counts.groupBy("id").agg(
        F.min(F.zeroifnull("count")).alias("private")
    )
    return members.drop("private").join(exclusive_counts, "id")


def _cross_chunk_assignments(
    members: DataFrame, max_weight: int, percent: int
) -> DataFrame:
    """Assign each document to every tile (chunk pair) where it may have a new match.

    Candidates must share a bucket and belong to different components. Large components get
    dedicated chunks here, so that their members are not compared with each other again.
    """
    docs = members.select("id", "family", "component", "weight").distinct()
    is_large = (F.sum("weight") > max_weight // 8).alias("is_large")
    docs = with_group_aggregates(docs, "component", is_large, spread_by="id")
    group_key = F.xxhash64("family", F.when(F.col("is_large"), F.col("component")))
    chunked = members.join(
        _assign_chunks(docs, group_key, max_weight).select("id", "chunk"), "id"
    )
    # A match requires (100 + percent) * overlap >= percent * (size + other size).
    # Exclusive shingles cannot contribute to the overlap.
    size = F.col("weight") - _DOCUMENT_WEIGHT
    size_bound = (100 + percent) * (size - F.col("private")) - percent * size
    chunked = checkpointed(
        chunked.withColumns({"need": percent * size, "room": size_bound})
    )
    chunk_stats = chunked.groupBy("bucket", F.col("chunk").alias("other")).agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min("need").alias("least_need"),
        F.max("room").alias("most_room"),
    )
    tile = F.xxhash64(F.least("chunk", "other"), F.greatest("chunk", "other"))
    return (
        chunked.join(chunk_stats, "bucket")
        .filter("component != low OR component != high")
        .filter("need <= most_room AND least_need <= room")
        .select(tile.alias("tile"), "id", "component")
        .distinct()
    )


def _verify(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full shingle sets in each tile and return edges between matching components.

    ``seats`` holds the document-to-tile assignments.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        components, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        roots = components[
            _union_similar_sets(*arrays.from_lists(tile["shingles"]), nodes, percent)
        ]
        is_merged = roots != components
        return pa.table([components[is_merged], roots[is_merged]], ["id", "root"])

    tiles = seats.join(sets.select("id", "shingles"), "id").groupBy("tile")
    return tiles.applyInArrow(find_edges, "id bigint, root bigint")


def _union_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, nodes: np.ndarray, percent: int
) -> list[int]:
    """Union the ``nodes`` of all similar sets and return each node's root.

    A scan compares one set with all others. Sets connected to the most central one are skipped:
    any set they match is either scanned itself or already connected.
    """
    sizes = np.diff(offsets)
    union_find = _UnionFind(nodes.max() + 1)
    distinct, codes = arrays.factorize(shingles)
    doc_freqs = np.bincount(codes)[codes]
    shared_counts = arrays.row_sums(doc_freqs > 1, offsets, np.int64)
    by_centrality = np.argsort(-arrays.row_sums(doc_freqs, offsets) / sizes)
    candidates = by_centrality[(100 * shared_counts >= percent * sizes)[by_centrality]]
    codes = codes[doc_freqs > 1].astype(np.intp)
    offsets = arrays.lengths_to_offsets(shared_counts)
    for doc in candidates:
        if doc != candidates[0] and union_find.find(nodes[doc]) == union_find.find(
            nodes[candidates[0]]
        ):
            continue
        in_doc = np.zeros(len(distinct), bool)
        in_doc[codes[offsets[doc] : offsets[doc + 1]]] = True
        overlap = arrays.row_sums(in_doc[codes], offsets, np.int64)
        for other in nodes[
            100 * overlap >= percent * (sizes[doc] + sizes - overlap)
        ].tolist():
            union_find.unite(nodes[doc], other)
    return union_find.roots()


class _UnionFind:
    """Disjoint sets over ``range(size)``, each rooted at its smallest member."""

    def __init__(self, size: int):
        self._parents = list(range(size))

    def find(self, node: int) -> int:
        parents = self._parents
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def unite(self, left: int, right: int) -> None:
        low, high = sorted((self.find(left), self.find(right)))
        self._parents[high] = low

    def roots(self) -> list[int]:
        return [self.find(node) for node in range(len(self._parents))]
