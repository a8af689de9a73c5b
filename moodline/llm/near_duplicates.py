"""Near-duplicate detection with tensored MinHash LSH, verified on full shingle sets.

Any two similar documents that share an LSH bucket end up in the same connected component, without
enumerating all pairs in a bucket:

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in the later steps.
2. Each document is compared with the centre of each of its buckets. This connects even a very
   large cluster of near duplicates with a few comparisons per document.
3. Buckets whose centres are in the same component form a block. If a block still spans several
   components, exact bounds prune most members, and the rest are compared in tiles of bounded size.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import alias_columns
from moodline.llm.batches import numbers, offsets_from_sizes
from moodline.llm.components import connected_components
from moodline.llm.frames import TILE_COLUMNS, Tiling, store, temp_column_name
from moodline.llm.id_bitmaps import join_ids
from moodline.llm.minhash import Similarity
from moodline.session import empty_frame
from moodline.storage.scratch import IterationScratch, materialize

TILE_SHINGLES = 1 << 18

_SHINGLES_PER_ROW = 64


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    `component_id` is the smallest id in the document's connected component, and the document with
    that id is kept. A text that is null or has no words matches nothing. Rows that share an id are
    treated as one document, which can match on any of their texts. A row with a null id matches
    nothing and is kept. Only `doc_id` and `text` are read.
    """
    scratch = IterationScratch()
    with scratch.next():
        texts = documents.select("doc_id", "text")
        sketches = materialize(similarity.with_sketches(texts).drop("text"))
        unique_docs, exact_edges = _collapse_exact_duplicates(
            sketches.dropna().filter("n_shingles > 0")
        )
        candidates = materialize(_find_candidates(unique_docs, similarity))
        shingle_sets = materialize(
            similarity.with_sets(join_ids(texts, candidates, "semi")).drop("text")
        )

        groups = connected_components(
            _verify_candidates(candidates, shingle_sets, similarity).union(exact_edges)
        )
        unresolved = _find_unresolved_documents(
            candidates.filter("n_members > 2"), groups, shingle_sets, similarity
        )
        extra_edges = store(
            _compare_in_tiles(unresolved, shingle_sets, similarity, tile_shingles)
        )
        if extra_edges.n_rows:
            groups = connected_components(groups.union(extra_edges.rows))
    with scratch.next():
        result = sketches.select("doc_id", "n_shingles")
        result = materialize(_with_group(result, groups, "doc_id", "component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    If several rows have that id, the one whose text sorts last is kept. Null-id rows are all kept.
    """
    groups = near_duplicate_groups(documents, similarity).dropna(subset="doc_id")
    remaining = join_ids(documents, groups.filter(~F.col("kept")), "anti")
    if groups.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return remaining
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked = remaining.filter("doc_id IS NOT NULL").withColumn(
        rank_col, F.row_number().over(window)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(remaining.filter("doc_id IS NULL"))
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per shingle set, and the edges linking its duplicates to it."""
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("halves").alias("halves"),
        F.count("*").alias("n_copies"),
    )
    unique_docs = materialize(by_fingerprint)
    duplicated = unique_docs.filter("n_copies > 1").select(
        "fingerprint", F.col("doc_id").alias("first")
    )
    return unique_docs, sketches.join(duplicated, "fingerprint").select(
        "doc_id", "first"
    )


def _find_candidates(unique_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and shared-bucket `centre`, with the largest `n_members`.

    Bucket keys match only if both half-keys do, so most documents are pruned before any are built.
    The centre is the member with the most frequent half-keys, typically the original of many near
    duplicates.
    """
    half_keys = unique_docs.select(
        "doc_id", "n_shingles", F.posexplode("halves").alias("place", "half")
    )
    shared = _filter_shared_keys(half_keys, "half", "doc_id", n_holders=F.count("*"))
    is_left = F.col("place") < similarity.n_halves
    half_keys_by_doc = shared.groupBy("doc_id").agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        F.min("n_shingles").alias("n_shingles"),
        F.sum("n_holders").alias("popularity"),
    )
    tie_break = F.pmod(F.xxhash64("doc_id"), 1 << 20)
    bucketed = (
        materialize(half_keys_by_doc.filter("size(lefts) > 0 AND size(rights) > 0"))
        .withColumn("centrality", F.shiftleft("popularity", 20) + tie_break)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(
            F.xxhash64("left", "right").alias("bucket"),
            "doc_id",
            "n_shingles",
            "centrality",
        )
    )
    centre = F.max_by("doc_id", "centrality")
    members = _filter_shared_keys(
        bucketed, "bucket", "doc_id", n_members=F.count("*"), centre=centre
    )
    pairs = members.groupBy("doc_id", "n_shingles", "centre")
    return pairs.agg(F.max("n_members").alias("n_members"))


def _filter_shared_keys(
    df: DataFrame, key_col: str, id_col: str, **aggregates: Column
) -> DataFrame:
    """Keep rows whose key has more than one distinct `id_col` value, and add per-key aggregates.

    Unlike a window, a partial aggregation and a join to its materialized result avoid shuffling
    all rows of a hot key to one task.
    """
    is_shared = (F.min(id_col) != F.max(id_col)).alias("is_contested")
    key_stats = df.groupBy(key_col).agg(is_shared, *alias_columns(aggregates))
    return df.join(
        materialize(key_stats.filter("is_contested").drop("is_contested")), key_col
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    n_common = F.size(F.array_intersect("shingles", "centre_shingles")).cast("bigint")
    return (
        candidates.filter("doc_id != centre")
        .join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("centre", "centre_shingles"), "centre")
        .filter(
            similarity.holds(n_common, F.size("shingles"), F.size("centre_shingles"))
        )
        .filter(F.size("shingles") > 0)
        .select("doc_id", "centre")
    )


def _with_group(
    df: DataFrame, groups: DataFrame, id_col: str, group_col: str
) -> DataFrame:
    joined = df.join(groups.toDF(id_col, group_col), id_col, "left")
    return joined.withColumn(group_col, F.coalesce(group_col, id_col))


def _find_unresolved_documents(
    candidates: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the documents that could still match one from another component in their block.

    A document's overlap is bounded by the number of its shingles that occur in any other component.
    This is usually too low for a match, e.g. when otherwise distinct documents share a licence.
    """
    assigned = _with_group(candidates, groups, "doc_id", "component")
    assigned = _with_group(assigned, groups, "centre", "main")
    assigned = materialize(
        assigned.select("main", "doc_id", "n_shingles", "component").distinct()
    )
    blocks = _filter_shared_keys(
        assigned, "main", "component", smallest=F.min("n_shingles")
    )
    block_docs = shingle_sets.join(
        blocks.select("doc_id", "component").distinct(), "doc_id"
    )
    shingles = (
        materialize(block_docs)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_counts = (
        _filter_shared_keys(shingles, "shingle", "component").groupBy("doc_id").count()
    )
    n_shared = F.col("count")
    can_match = similarity.holds(
        n_shared, F.col("n_shingles"), F.greatest("smallest", n_shared)
    )
    return materialize(
        blocks.join(materialize(shared_counts), "doc_id").filter(can_match)
    )


def _compare_in_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between components by comparing a block's non-`main` members with the block."""
    schema = "component bigint, other bigint"
    non_main = members.filter("component != main")
    weight = F.col("n_shingles") + _SHINGLES_PER_ROW
    tiling = Tiling.plan(non_main, members, "main", weight, tile_shingles)
    if not tiling.grid.n_rows:
        return empty_frame(members.sparkSession, schema)
    left, right = (
        side.select("main", *TILE_COLUMNS, "doc_id", "component").join(
            shingle_sets, "doc_id"
        )
        for side in (tiling.left(non_main, "doc_id"), tiling.right(members, "doc_id"))
    )
    return tiling.apply(left, right, partial(_link_tile, similarity), schema).distinct()


def _link_tile(similarity: Similarity, left: pa.Table, right: pa.Table) -> pa.Table:
    """Compare a tile's full shingle sets, and return only the edges needed to connect matches."""
    sizes = [
        numbers(pc.list_value_length(side["shingles"])).astype(int)
        for side in (left, right)
    ]
    all_shingles = np.concatenate(
        [numbers(pc.list_flatten(side["shingles"])) for side in (left, right)]
    )
    vocabulary, shingle_ids = np.unique(all_shingles, return_inverse=True)
    left_ids, right_ids = np.split(shingle_ids, [sizes[0].sum()])
    right_row_idx = np.repeat(np.arange(len(right)), sizes[1])
    right_components = numbers(right["component"]).copy()
    edges = set()
    for component, (start, end) in zip(
        numbers(left["component"]), pairwise(offsets_from_sizes(sizes[0]))
    ):
        in_left_doc = np.zeros(len(vocabulary), bool)
        in_left_doc[left_ids[start:end]] = True
        n_common = np.bincount(
            right_row_idx[in_left_doc[right_ids]], minlength=len(right)
        )
        is_similar = (n_common > 0) & similarity.holds(n_common, end - start, sizes[1])
        matched_components = np.setdiff1d(right_components[is_similar], component)
        edges.update((component, other) for other in matched_components)
        right_components[np.isin(right_components, matched_components)] = component
    pairs = np.array(sorted(edges), np.int64).reshape(-1, 2)
    return pa.table({"component": pairs[:, 0], "other": pairs[:, 1]})
