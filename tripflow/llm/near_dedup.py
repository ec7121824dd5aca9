"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard checks and union-find.

1. Documents with identical shingle sets collapse into one *node*, so exact copies add no more work.
2. Nodes whose signatures match in a band share an LSH bucket. Each bucket's leader is the member
   with the highest centrality, defined as the total size of all its shared buckets.
3. Each node is verified against its most frequent leader. This connects most of a near-duplicate
   cluster with one comparison per member, regardless of cluster size.
4. For buckets that still span multiple components, `neighbourhoods` finds all remaining edges.

No candidate is dropped, every edge is verified, and no task has to hold an entire bucket.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bool_or,
    coalesce,
    col,
    explode,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tripflow.llm.corpus import ROW_KEY_TYPE, row_key, select_rows_by_key, text_or_empty
from tripflow.llm.neighbourhoods import SHINGLES_PER_BLOCK, find_remaining_edges
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tripflow.llm.tasks import Columns, map_slices
from tripflow.llm.union_find import find_connected_components
from tripflow.llm.workspace import Workspace, keep
from tripflow.operators.joins import join_lookup

# Computing a signature can use up to one byte per shingle per signature slot.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH settings. Texts match if their Jaccard similarity is at least `percent`.

    A pair with similarity s shares no band with probability about
    (1 - s ** rows_per_band) ** bands. With the defaults, this false negative rate is below one in
    a million at the threshold and drops sharply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.percent, self.bands, self.rows_per_band) < 1:
            raise ValueError(f"All settings must be positive: {self}")


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: Columns) -> Columns:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        bands = settings.bands
        band_keys = compute_band_keys(
            compute_signatures(sets, bands * settings.rows_per_band), bands
        )
        return {
            "row_key": batch["row_key"],
            "n_shingles": sets.lengths,
            "set_key": [xxh3_128_digest(shingles) for shingles in sets],
            "buckets": RaggedArray(
                band_keys.ravel(), np.arange(len(sets) + 1) * bands
            ).to_arrow(),
        }

    schema = f"row_key {ROW_KEY_TYPE}, n_shingles bigint, set_key binary, buckets array<bigint>"
    return map_slices(texts, sketch_batch, schema, most_bytes=_SLICE_BYTES)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id and a representative row to each distinct non-empty shingle set."""
    return (
        sketches.where(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_bucket_leaders(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (`node`, `leader`) pairs with the leader's `centrality` and the bucket `count`."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().where(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = workspace.store(
        join_lookup(node_buckets, shared_buckets, ["bucket"]).select(
            "bucket", "node", centrality
        )
    )
    most_central = F.max(struct("centrality", col("node").alias("leader")))
    leaders = members.groupBy("bucket").agg(most_central.alias("best"))
    node_leaders = join_lookup(members, leaders, ["bucket"]).select("node", "best.*")
    return node_leaders.groupBy(*node_leaders.columns).count()


def _select_candidates(node_leaders: DataFrame) -> DataFrame:
    """Pick the likeliest `leader` for each `node` in a shared bucket and flag leaders in `leads`.

    Bucket count ranks above centrality because the most central leader may belong to a larger
    cluster that is similar but below the threshold.
    """
    is_follower = col("node") != col("leader")
    return node_leaders.groupBy("node").agg(
        max_by("leader", struct(is_follower, "count", "centrality", "leader")).alias(
            "leader"
        ),
        bool_or(~is_follower).alias("leads"),
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Add `shingles` to the candidates. Shingle sets of other nodes are never materialised."""

    def shingle_batch(batch: Columns) -> Columns:
        sets = build_shingle_sets(batch["text"], shingle_words)
        signed_sets = RaggedArray(sets.values.view(np.int64), sets.offsets)
        return {**batch, "n_shingles": sets.lengths, "shingles": signed_sets.to_arrow()}

    candidate_texts = (
        join_lookup(texts, candidates, ["row_key"])
        .drop("row_key")
        .dropDuplicates(["node"])
    )
    schema = "node bigint, leader bigint, leads boolean, n_shingles bigint, shingles array<bigint>"
    return map_slices(candidate_texts, shingle_batch, schema)


def _find_edges_to_leaders(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    followers = shingle_sets.where(col("node") != col("leader"))
    leaders = (
        shingle_sets.where("leads").select("node", "shingles").toDF("leader", "theirs")
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = col("n_shingles") + size("theirs")
    return (
        join_lookup(followers, leaders, ["leader"])
        .where((100 + threshold_pct) * intersection_size >= threshold_pct * total_size)
        .select(col("node").alias("left"), col("leader").alias("right"))
    )


def _with_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add the component root of `node_col` as `root_col`. An isolated node is its own root."""
    roots = components.select(col("node").alias(node_col), col("root").alias(root_col))
    return join_lookup(df, roots, [node_col], "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    settings: SimilaritySettings,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each non-isolated `node` with the `root` of its connected component."""
    node_leaders = workspace.store(_find_bucket_leaders(nodes, workspace))
    candidates = nodes.select("node", "row_key").join(
        _select_candidates(node_leaders), "node"
    )
    shingle_sets = workspace.store(
        _with_shingles(texts, candidates, settings.shingle_words)
    )
    components = find_connected_components(
        _find_edges_to_leaders(shingle_sets, settings.percent), workspace
    )

    host_nodes = (
        _with_root(node_leaders, components, "leader", "host")
        .select("host", "node")
        .distinct()
    )
    nodes_with_sizes = host_nodes.join(
        shingle_sets.select("node", "n_shingles"), "node"
    )
    members = workspace.store(_with_root(nodes_with_sizes, components, "node", "root"))
    remaining_edges = find_remaining_edges(
        members,
        shingle_sets.select("node", "shingles"),
        settings.percent,
        block_size,
        workspace,
    )
    return find_connected_components(
        components.toDF("left", "right").unionByName(remaining_edges), workspace
    )


def _mark_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings, block_size: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty())
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        sketches = workspace.store(_compute_sketches(texts, settings))
        nodes = workspace.store(_build_nodes(sketches))
        components = _find_components(texts, nodes, settings, block_size, workspace)

        node_roots = _with_root(
            nodes.select("set_key", "node", "first_id"), components, "node", "root"
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("first_id").alias("smallest_id")
        )
        labelled_nodes = join_lookup(node_roots, component_ids, ["root"])
        doc_id = col("row_key.doc_id")
        component_id = coalesce("smallest_id", doc_id)
        marked_docs = join_lookup(sketches, labelled_nodes, ["set_key"], "left").select(
            doc_id,
            "n_shingles",
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
            "row_key",
            "root",
        )
        return keep(marked_docs, "near-duplicates")


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the smallest id in the connected component, and the row with that id is kept.
    Texts are never truncated. A text shorter than one shingle becomes a single shingle. Null texts
    and texts without words match nothing. A row with a null id is matched normally, but is kept
    only if every id in its component is null. Duplicate rows get the same result, and rows that
    share only an id are evaluated independently. `block_size` bounds per-task memory and does not
    affect the result.
    """
    return _mark_near_duplicates(docs, settings, block_size).drop("row_key", "root")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, preserving all columns."""
    kept_rows = _mark_near_duplicates(docs, settings).where("kept")
    unlinked_key = when(col("root").isNull(), col("row_key")).alias("unlinked")
    return select_rows_by_key(
        docs,
        kept_rows.groupBy("root", unlinked_key).agg(F.min("row_key").alias("row_key")),
    )
