"""Near-duplicate document detection using MinHash LSH banding.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match on
a band share a bucket, where each is compared only with the bucket's leader: first by signature,
then by full shingle set. This connects almost every cluster with a number of comparisons linear in
its size. Buckets that still span multiple components are resolved exactly by
:mod:`tickloom.llm.open_buckets`, so no match within a bucket is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    PassthroughColumns,
    quoted_col,
    row_key,
    aggregate_for_join,
)
from tickloom.llm.components import connected_components
from tickloom.llm.open_buckets import find_remaining_edges
from tickloom.llm.scratch import keep
from tickloom.llm.shingles import MINHASH_BYTES, Shingler, agreement
from tickloom.llm.texts import add_columns
from tickloom.operators.joins import lookup_join

# Pairs whose estimated similarity is at most this far below the threshold still get an exact check.
_ESTIMATE_TOLERANCE = 0.1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    bands: int = 32,
    band_size: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace with A-Z lowercased. A text shorter than ``shingle_words``
    produces a single shingle of all its words. Each row is returned with ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is the
    row's own id). With the default bands, the false negative rate for a pair at exactly 80%
    similarity is 1 in 21 million.

    Texts that are null or have no words never match. Duplicate rows get the same result, and rows
    that share only an id are each evaluated on their own text. A row with a null id never matches,
    has no component and is kept.
    """
    if not (0 < percent <= 100 and min(shingle_words, bands, band_size) > 0):
        raise ValueError(
            "percent must be from 1 to 100, and shingles and bands may not be empty"
        )
    shingler = Shingler(shingle_words, bands * band_size)
    join_key = row_key(id_column, text_column).alias("row")
    texts = docs.select(
        join_key,
        quoted_col(id_column).alias("id"),
        quoted_col(text_column).alias("text"),
    )
    sketch_schema = "size long, digest binary, signature binary"
    sketches = add_columns(
        texts, "text", shingler.sketches, sketch_schema, keep_source=False
    )
    sketches = keep(sketches, "sketches")

    nodes = keep(_deduplicate_shingle_sets(sketches), "nodes")
    buckets = keep(_find_candidate_buckets(nodes, bands, band_size), "buckets")
    candidate_nodes = nodes.join(buckets, "node", "left_semi").select("row", "node")
    shingle_sets = (
        lookup_join(texts, candidate_nodes, ["row"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = add_columns(
        shingle_sets, "text", shingler.sets, "shingles array<long>", keep_source=False
    )
    shingle_sets = keep(shingle_sets, "shingle-sets")

    leader_components = connected_components(
        _find_leader_edges(buckets, nodes, shingle_sets, percent)
    )
    merged_components = connected_components(
        find_remaining_edges(buckets, shingle_sets, leader_components, percent)
    )
    clustered = (
        nodes.join(leader_components, "node", "left")
        .select("digest", "id", coalesce("root", "node").alias("node"))
        .join(merged_components, "node", "left")
        .select("digest", "id", coalesce("root", "node").alias("group"))
    )
    cluster_labels = aggregate_for_join(clustered, "group", F.min("id").alias("label"))
    digest_labels = clustered.join(cluster_labels, "group").select("digest", "label")
    row_labels = (
        sketches.select("row", "size", "digest")
        .distinct()
        .join(digest_labels, "digest", "left")
    )

    passthrough = PassthroughColumns(
        docs, replaced=["n_shingles", "component_id", "kept"]
    )
    component_id = when(col("id").isNotNull(), coalesce("label", "id"))
    return (
        docs.select(*passthrough.hidden(), join_key, quoted_col(id_column).alias("id"))
        .join(row_labels, "row")
        .select(
            *passthrough.restored(),
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(text_column).alias("text")
    )
    retained_docs = find_near_duplicates(texts, **options).filter("kept")
    retained_keys = retained_docs.select(row_key("doc_id", "text").alias("row"))
    passthrough = PassthroughColumns(docs)
    keyed_docs = docs.select(
        *passthrough.hidden(), row_key(id_column, text_column).alias("row")
    )
    return (
        keyed_docs.join(retained_keys, "row", "left_semi")
        .dropDuplicates(["row"])
        .select(passthrough.restored())
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set, represented by its row with the minimum id."""
    return (
        sketches.filter((col("size") > 0) & col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min(struct("id", "row", "signature")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )


def _find_candidate_buckets(nodes: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Return the members of multi-node buckets, each with its bucket's leader (minimum node id)."""
    band_bytes = band_size * MINHASH_BYTES
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(bands)
    )
    members = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    leaders = aggregate_for_join(
        members, "bucket", F.min("node").alias("leader"), count("*").alias("n")
    )
    return members.join(leaders.filter("n > 1"), "bucket").select(
        "bucket", "node", "leader"
    )


def _find_leader_edges(
    buckets: DataFrame, nodes: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return verified edges from each node to its top-scoring and lowest-id candidate leaders."""

    def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        node_values = values.toDF("node", "own")
        leader_values = values.toDF("leader", "leaders")
        return pairs.join(node_values, "node").join(leader_values, "leader")

    pairs = (
        buckets.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )
    estimated_similarity = arrow_udf(agreement, "double")("own", "leaders")
    best_leader = F.max(struct("estimate", "leader"))["leader"]
    candidate_pairs = (
        join_pair_values(pairs, nodes.select("node", "signature"))
        .select(
            "node", "leader", explode(array(estimated_similarity)).alias("estimate")
        )
        .filter(col("estimate") >= percent / 100 - _ESTIMATE_TOLERANCE)
        .groupBy("node")
        .agg(array_distinct(array(best_leader, F.min("leader"))).alias("chosen"))
        .select("node", explode("chosen").alias("leader"))
    )
    intersection_size = size(array_intersect("own", "leaders")).cast("long")
    size_sum = size("own").cast("long") + size("leaders")
    verified_pairs = join_pair_values(candidate_pairs, shingle_sets).filter(
        (100 + percent) * intersection_size >= percent * size_sum
    )
    return verified_pairs.select(col("node").alias("a"), col("leader").alias("b"))
