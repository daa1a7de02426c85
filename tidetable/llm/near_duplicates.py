"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Sketch every text in one scan, and deduplicate identical shingle sets to one document each.
2. Treat sets whose sketches match in a band, and so share an LSH *bucket*, as candidates.
3. Group candidates by pivot (``home``), the lowest-id document they share a bucket with, into
   size-bounded *blocks* that each include the pivot's text. A task verifies one block on the full
   shingle sets. This connects a near-duplicate cluster of any size in linear work.
4. Find buckets that still span several blocks and components. Documents outside a bucket's largest
   component are *unmatched* (``stray``). Prune those with too many unique shingles to reach the
   similarity threshold.
5. While many unmatched documents remain, e.g. because the pivot was unrepresentative, verify their
   blocks again with an *anchor* from the largest component. Repeat while each pass halves them.
6. Compare the remaining unmatched blocks pairwise with every block in their buckets, so that no
   candidate pair is missed.

Document pairs are never materialized as rows: a task emits one edge per merge.
"""

from __future__ import annotations

import math

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from tidetable.llm.lookups import lookup_join, exclude_keys
from tidetable.llm.shingles import (
    PackedSets,
    SimilarityConfig,
    compute_lsh_buckets,
    hashed_shingles,
    merge_similar,
    numbered_shingles,
)
from tidetable.llm.tasks import add_columns
from tidetable.operators.graph import connected_components
from tidetable.scratch import materialize, temporary_path

# Target load per block, in shingles. A fixed overhead per document also bounds the document count.
BLOCK_LOAD = 600_000
_DOCUMENT_LOAD = 200
# Up to this many unmatched blocks per pivot, exhaustive comparison is cheaper than another pass.
_FEW_BLOCKS = 4
_IS_STRAY = "exists(places, place -> place.stray)"


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the
    lowest id in the component, and that document is marked ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Null and blank texts have no shingles and no edges. Rows that share an id are
    treated as one document, which can match through any of their texts. A row with a null id
    matches nothing, has a null component and is kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    with temporary_path(documents.sparkSession, "near-duplicates") as work_dir:
        components = _ComponentBuilder(similarity, work_dir).components(texts, sketches)
        labelled = lookup_join(sketches, components, ["doc_id"], "left")
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    groups = near_duplicate_groups(documents, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected = materialize(id_counts.filter("NOT kept OR count > 1"))
    unaffected = exclude_keys(documents, col("doc_id"), affected.select("doc_id"))
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    rows = documents.select("doc_id", struct("*").alias("document"))
    deduplicated = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi", sieve=True)
        .groupBy("doc_id")
        .agg(expr("max_by(document, struct(document.text)) AS document"))
    )
    return unaffected.union(deduplicated.select("document.*"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        sets = hashed_shingles(batch, similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return sets.sizes, digests, list(compute_lsh_buckets(sets, similarity))

    schema = "n_shingles long, digest binary, buckets array<long>"
    return add_columns(texts, col("text"), sketch_batch, schema).drop("text")


class _ComponentBuilder:
    """Builds connected components from sketches, storing intermediate tables in ``work_dir``."""

    def __init__(self, similarity: SimilarityConfig, work_dir: str) -> None:
        self._similarity = similarity
        self._work = work_dir

    def components(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for every document with an edge."""
        sets, duplicate_edges = self._distinct_sets(sketches)
        candidates = self._store(self._in_blocks(self._candidates(sets)))
        ids = candidates.select("doc_id")
        candidate_texts = lookup_join(
            texts, ids, ["doc_id"], "left_semi", under=self._work, sieve=True
        )
        texts = self._store(candidate_texts.distinct())

        groups = candidates.selectExpr(
            "block AS meeting", "explode(array(doc_id, home)) AS doc_id"
        )
        groups = groups.distinct().withColumn("component", col("doc_id"))
        edges = self._verified_edges(groups, candidates, texts).union(duplicate_edges)
        labels = self._store(
            connected_components(edges, self._work).toDF("doc_id", "component")
        )

        seed, max_blocks = 0, math.inf
        while True:
            unresolved = self._able_to_link(
                self._unsettled(candidates, labels, seed), texts
            )
            loads = (
                unresolved.filter(_IS_STRAY)
                .groupBy("home")
                .agg(F.sum("load").alias("load"))
            )
            if not (n_blocks := loads.agg(F.max("load") / BLOCK_LOAD).first()[0]):
                break
            is_last = not _FEW_BLOCKS < n_blocks <= max_blocks
            groups = (
                self._stray_seats(unresolved)
                if is_last
                else self._anchor_seats(unresolved)
            )
            labels = self._merged(
                labels, unresolved, self._verified_edges(groups, candidates, texts)
            )
            if is_last:
                break
            seed, max_blocks = seed + 1, n_blocks / 2

        min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        return self._join(labels, min_ids, "component", "inner", "doc_id").drop(
            "component"
        )

    def _distinct_sets(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lowest-id document per shingle set, and edges to it from its duplicates."""
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = self._store(
            eligible.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"),
                first("buckets").alias("buckets"),
                count("*").alias("copies"),
            )
        )
        canonical_ids = sets.filter("copies > 1").selectExpr(
            "digest", "doc_id AS original"
        )
        duplicates = self._join(eligible, canonical_ids, "digest", "inner", "doc_id")
        return sets, duplicates.selectExpr("doc_id AS a", "original AS b")

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return documents that share LSH buckets, with those ``buckets`` and a pivot, ``home``."""
        members = sets.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
        shared = members.groupBy("bucket").agg(
            F.min("doc_id").alias("home"), F.max("doc_id")
        )
        shared = (
            shared.toDF("bucket", "home", "last").filter("home < last").drop("last")
        )
        return (
            self._join(members, shared, "bucket", "inner", "doc_id")
            .groupBy("doc_id")
            .agg(
                (F.max("n_shingles") + _DOCUMENT_LOAD).alias("load"),
                F.min("n_shingles").alias("n_shingles"),
                F.min("home").alias("home"),
                collect_set("bucket").alias("buckets"),
            )
        )

    def _in_blocks(self, documents: DataFrame) -> DataFrame:
        """Add ``block`` by hashing each pivot's documents into enough blocks for their load."""
        documents = self._store(documents)
        block_counts = documents.groupBy("home").agg(
            ceil(F.sum("load") / BLOCK_LOAD).alias("blocks")
        )
        joined = self._join(
            documents, block_counts.filter("blocks > 1"), "home", "left", "doc_id"
        )
        block_sql = "xxhash64(home, pmod(xxhash64(doc_id), coalesce(blocks, 1)))"
        return joined.withColumn("block", expr(block_sql)).drop("blocks")

    def _unsettled(
        self, candidates: DataFrame, labels: DataFrame, seed: int
    ) -> DataFrame:
        """Return the documents in buckets that span multiple blocks and components.

        ``places`` lists each document's memberships in those buckets.
        """
        labelled = candidates.join(labels, "doc_id", "left")
        labelled = self._store(
            labelled.withColumn("component", coalesce("component", "doc_id"))
        )
        members = labelled.withColumn("bucket", explode("buckets")).drop("buckets")
        component_stats = members.groupBy("bucket", "component").agg(
            count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
            F.min("n_shingles").alias("shortest"),
            min_by("doc_id", xxhash64("doc_id", lit(seed))).alias("member"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            expr("max(struct(size, component, member)) AS largest"),
            expr("count(*) > 1 AND min(low) < max(high) AS is_split"),
            F.min("shortest").alias("shortest"),
        )
        membership_sql = "struct(bucket, component <> largest.component AS stray)"
        return self._store(
            self._join(
                members, bucket_stats.filter("is_split"), "bucket", "inner", "doc_id"
            )
            .groupBy("doc_id", "component", "n_shingles", "load", "home", "block")
            .agg(
                expr(f"collect_list({membership_sql}) AS places"),
                expr(
                    "max(largest) FILTER (WHERE component <> largest.component) AS anchor"
                ),
                F.min("shortest").alias("shortest"),
            )
        )

    def _able_to_link(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune documents whose similarity upper bound is below the threshold.

        The bound assumes a best-case match that has all of the document's non-unique shingles and
        is as short as any document in its buckets. This avoids comparing large groups of texts
        that only share a long passage.
        """
        if unresolved.isEmpty():
            return unresolved
        width = self._similarity.shingle_words

        def hash_batch(batch: pa.Array) -> list:
            return [
                [shingles.view("int64") for shingles in hashed_shingles(batch, width)]
            ]

        texts = self._join(texts, unresolved.select("doc_id"), "doc_id", "left_semi")
        unique_counts = (
            add_columns(texts, col("text"), hash_batch, "shingles array<long>")
            .selectExpr("doc_id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
            .filter("doc_id = last")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
            # The unique shingle count is not meaningful for an id with multiple texts.
            .join(
                texts.groupBy("doc_id").count().filter("count > 1"),
                "doc_id",
                "left_anti",
            )
        )
        max_overlap = col("n_shingles") - zeroifnull("own")
        combined_size = col("n_shingles") + greatest(max_overlap, "shortest")
        can_match = self._similarity.reached(max_overlap, combined_size)
        return self._store(
            unresolved.join(unique_counts, "doc_id", "left").filter(can_match)
        )

    def _anchor_seats(self, unresolved: DataFrame) -> DataFrame:
        """Build one comparison group per block from its unmatched documents and their anchors."""
        anchor_sql = "struct(anchor.member AS doc_id, anchor.component AS component)"
        members_sql = f"inline(array(struct(doc_id, component), {anchor_sql}))"
        return (
            unresolved.filter(_IS_STRAY)
            .selectExpr("block AS meeting", members_sql)
            .distinct()
        )

    def _stray_seats(self, unresolved: DataFrame) -> DataFrame:
        """Build block-pair groups that compare each unmatched document with its entire bucket."""
        # Block unmatched documents separately, so a large component is compared with a small set
        # of them only once.
        rekeyed = unresolved.withColumn("home", xxhash64("home", expr(_IS_STRAY)))
        blocked = self._in_blocks(rekeyed)
        members = blocked.selectExpr("doc_id", "component", "block", "inline(places)")
        # Pair every block in a bucket with the bucket's unmatched documents. Blocks that contain
        # unmatched documents are also paired with the rest of the bucket.
        pairings = (
            members.groupBy("bucket", col("block").alias("host"))
            .agg(expr("IF(any(stray), array(true, false), array(true)) AS invited"))
            .selectExpr("bucket", "explode(invited) AS stray", "host")
        )
        join_keys = ["bucket", "stray"]
        paired = lookup_join(
            members, pairings, join_keys, "inner", ["doc_id"], self._work
        )
        group_key_sql = "xxhash64(least(block, host), greatest(block, host)) AS meeting"
        return paired.selectExpr(group_key_sql, "doc_id", "component").distinct()

    def _verified_edges(
        self, groups: DataFrame, candidates: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return edges ``a``, ``b`` between components that match within a comparison group.

        Comparison groups are keyed by the ``meeting`` column.
        """
        similarity = self._similarity

        def verify_group(group: pa.Table) -> pa.Table:
            old_labels = group["component"].to_numpy()
            shingles = numbered_shingles(
                group["text"].combine_chunks(), similarity.shingle_words
            )
            bucket_lists = group["buckets"].combine_chunks()
            bucket_indices = bucket_lists.flatten().dictionary_encode().indices
            buckets = PackedSets(
                bucket_indices.to_numpy(), bucket_lists.value_lengths().to_numpy()
            )
            new_labels = merge_similar(old_labels, shingles, buckets, similarity)
            return pa.table({"a": old_labels, "b": new_labels}).filter(
                old_labels != new_labels
            )

        members = groups.join(candidates.select("doc_id", "buckets"), "doc_id")
        member_texts = self._join(texts, members, "doc_id", "inner").drop("doc_id")
        return member_texts.groupBy("meeting").applyInArrow(
            verify_group, "a long, b long"
        )

    def _merged(
        self, labels: DataFrame, unresolved: DataFrame, edges: DataFrame
    ) -> DataFrame:
        """Merge the components connected by ``edges`` and return the updated labels."""
        merges = connected_components(edges, self._work).toDF("component", "merged")
        all_labels = labels.union(unresolved.select("doc_id", "component"))
        joined = self._join(all_labels, merges, "component", "left", "doc_id")
        relabelled = joined.selectExpr(
            "doc_id", "coalesce(merged, component) AS component"
        )
        return self._store(relabelled.distinct())

    def _join(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str, *spread_by: str
    ) -> DataFrame:
        return lookup_join(rows, lookup, [key], how, spread_by, self._work)

    def _store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self._work)
