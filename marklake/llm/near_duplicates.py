"""Near-duplicate detection by locality-sensitive hashing of banded SetSketch registers.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Sketches that match in a band of registers share a bucket.
3. Each member is compared only with its bucket's hub: first by the likelihood of their sketches,
   then on the full sets. This connects most of a duplicate group in linear time.
4. Buckets that still span several components are resolved exactly. Members that share too few
   shingles with other components are pruned, and the rest are compared in tiles of bounded size.

No bucket is truncated or collected into a single task, and no step materialises all of its pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from marklake.llm.batches import apply_arrow_kernel
from marklake.llm.columns import (
    null_to_empty,
    positions,
    unique_column_name,
    with_struct_fields,
)
from marklake.llm.shingles import SimilarityConfig
from marklake.operators.components import connected_components
from marklake.operators.keyed import (
    first_per_key,
    filter_by_keys,
    join_unique,
    distinct_keys,
)
from marklake.sources.scratch import checkpoint

# Per-document overhead in a block, measured in shingles: covers its sketch and its comparisons.
_SHINGLES_PER_MEMBER = 200


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented by its set of word shingles, with A to Z lower-cased; a text shorter
    than one shingle counts as a single shingle. Sets that meet the ``similarity`` threshold share
    an edge. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``.

    A null or wordless text has no shingles and no edges. Rows that share an id count as one
    document with the edges of all their texts. A row with a null id has no edges and no component,
    and is kept. Other columns are ignored. ``block_shingles`` bounds task memory in step 4 and
    does not affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sketches = checkpoint(_with_sketches(texts, similarity).drop("text"))
    eligible = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    members = _bucket_members(
        first_per_key(eligible, ["fingerprint"], "doc_id"), similarity
    )
    candidate_texts = filter_by_keys(
        texts, distinct_keys(members, ["doc_id"])
    ).distinct()
    candidates = checkpoint(
        _with_sketches(candidate_texts, similarity).drop("fingerprint")
    )

    hubs = members.groupBy("bucket").agg(_most_central("doc_id").alias("hub"))
    hub_pairs = join_unique(members, hubs, ["bucket"], "inner")
    hub_pairs = checkpoint(hub_pairs.filter(col("doc_id") != col("hub")))
    edges = _find_identical_set_edges(eligible).union(
        _find_hub_edges(hub_pairs, candidates, similarity)
    )
    labels = connected_components(edges)

    unresolved = checkpoint(
        _filter_cross_component_keys(_with_component(hub_pairs, labels), "bucket")
    )
    if not unresolved.isEmpty():
        edges = _find_remaining_edges(
            unresolved, candidates, similarity, block_shingles
        )
        labels = connected_components(edges.union(labels))
    return _with_component(sketches.select("doc_id", "n_shingles"), labels).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents marked ``kept`` with all their columns, deduplicated by id and text."""
    row_counts = (
        group_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    affected_ids = checkpoint(row_counts.filter(~col("kept") | (col("count") > 1)))
    repeated_ids = affected_ids.filter("kept")

    def filter_by_id(ids: DataFrame, how: str) -> DataFrame:
        join_key = unique_column_name(documents, "doc_id")
        keys = distinct_keys(ids, ["doc_id"]).toDF(join_key)
        return documents.join(keys, col("doc_id").eqNullSafe(col(join_key)), how)

    unaffected = filter_by_id(affected_ids, "anti")
    if repeated_ids.isEmpty():
        return unaffected
    return unaffected.union(
        filter_by_id(repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _with_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "n_shingles bigint, fingerprint binary, sketch binary"
    return with_struct_fields(
        texts, apply_arrow_kernel(similarity.sketch_texts, col("text"), schema)
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_unique(df, labels.toDF("doc_id", "component"), ["doc_id"])
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _most_central(column: str) -> Column:
    return max_by(column, struct("centrality", "doc_id"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return filter_by_keys(df, key_flags.filter("is_shared").select(key))


def _find_identical_set_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from each document to the smallest id with the same shingle set."""
    representatives = sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("b"))
    pairs = join_unique(sketches, representatives, ["fingerprint"], "inner")
    return pairs.select(col("doc_id").alias("a"), "b").filter(col("a") != col("b"))


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centrality`` for buckets with more than one member.

    Centrality is the sum of a document's bucket sizes. In a group of edited copies it is highest
    for the original, which most of the others are linked to.
    """
    band_bytes = 2 * similarity.registers_per_band
    band_registers = substring("sketch", (col("band") - 1) * band_bytes + 1, band_bytes)
    banded = sketches.withColumn("band", explode(positions(lit(similarity.bands))))
    entries = banded.select(xxhash64("band", band_registers).alias("bucket"), "doc_id")
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    members = join_unique(entries, shared_buckets, ["bucket"], "inner")
    return checkpoint(members.select("bucket", "doc_id", centrality))


def _find_hub_edges(
    hub_pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges between bucket members and their hubs."""
    details = candidates.select("doc_id", struct("text", "n_shingles", "sketch"))
    pairs = hub_pairs.select("doc_id", "hub").distinct().toDF("a", "b")
    for side in ("a", "b"):
        pairs = join_unique(pairs, details.toDF(side, f"of_{side}"), [side], "inner")
    is_link = apply_arrow_kernel(
        similarity.confirm_pairs, struct("of_a", "of_b"), "boolean"
    )
    return (
        with_struct_fields(pairs, struct(is_link.alias("is_link")))
        .filter("is_link")
        .select("a", "b")
    )


def _find_remaining_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the cross-component edges that the hub comparisons missed."""
    shingles = apply_arrow_kernel(
        similarity.list_shingles, col("text"), "array<bigint>"
    )
    components = members.select("doc_id", "component").distinct()
    shingle_sets = join_unique(candidates, components, ["doc_id"], "inner")
    shingle_sets = checkpoint(
        shingle_sets.withColumn("shingles", shingles).drop("text")
    )
    tiles = _assign_tiles(
        _prune_by_overlap_bound(members, shingle_sets, similarity.percent),
        block_shingles,
    )
    return (
        join_unique(tiles, shingle_sets, ["doc_id"], "inner")
        .groupBy("bucket", "low", "high")
        .applyInArrow(lambda tile: similarity.link_tile(tile), "a bigint, b bigint")
    )


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop members that provably have no edge to another component.

    A document's overlap with any document in another component is at most the number of its
    shingles that occur in other components. This bound prunes, in linear time, large groups that
    only share a passage and copies that were edited too heavily.
    """
    size = col("n_shingles")
    max_overlap = col("count")
    occurrences = shingle_sets.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    bounds = (
        _filter_cross_component_keys(occurrences, "shingle")
        .groupBy("doc_id", size)
        .count()
    )
    eligible = join_unique(
        members,
        bounds.filter(100 * max_overlap >= threshold_percent * size),
        ["doc_id"],
        "inner",
    )
    eligible = checkpoint(eligible)
    bucket_stats = eligible.groupBy("bucket").agg(
        F.min(size).alias("smallest"), _most_central("component").alias("core")
    )
    min_union = size + col("smallest") - max_overlap
    with_stats = join_unique(eligible, bucket_stats, ["bucket"], "inner")
    return checkpoint(
        with_stats.filter(100 * max_overlap >= threshold_percent * min_union)
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks and list each member's tiles, the block pairs (low, high).

    The bucket's core component gets its own blocks, which need not be compared with one another.
    """
    in_core = col("component") == col("core")
    load = (col("n_shingles") + _SHINGLES_PER_MEMBER) / block_shingles
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum(when(in_core, 0).otherwise(least(load, lit(1))))).alias("outer"),
        ceil(F.sum(when(in_core, least(load, lit(1))).otherwise(0))).alias("inner"),
    )
    n_outer = col("outer").cast("int")
    n_inner = col("inner").cast("int")
    id_hash = xxhash64("doc_id")
    block = 1 + when(in_core, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partner_block = explode(
        positions(when(in_core, n_outer).otherwise(n_outer + n_inner))
    )
    assignments = join_unique(members, block_counts, ["bucket"], "inner").select(
        "bucket", "doc_id", block.alias("block"), partner_block.alias("partner")
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return assignments.withColumns(tile_keys).drop("partner")
