"""Sentiment reports by tag, for messages with a `sentiment` and an array of distinct `tags`.

A message with k tags adds k * (k - 1) directed edges to the co-occurrence graph. These are never
materialized: the graph is stored as memberships in distinct tag sets, at most k rows per message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.labels import label_counts
from moodline.functions.parsing import evaluate_once
from moodline.functions.text import tags
from moodline.operators.lookup import Lookup
from moodline.session import run_concurrently
from moodline.storage.scratch import IterationScratch, materialize

_BITS_PER_BLOCK = 64
_TAGS_PER_SLICE = 1024


def extract_tags(messages: DataFrame, prefixes: str = "#@") -> DataFrame:
    """Extract `tags` starting with one of `prefixes` from `body`, dropping messages with none."""
    return messages.withColumn(
        "tags", evaluate_once(tags(F.col("body"), prefixes))
    ).filter(F.size("tags") > 0)


def sentiment_by_tag(scored: DataFrame) -> DataFrame:
    """Return message counts by sentiment and the earliest and latest `arrived_at` per `tag`."""
    return (
        scored.withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_messages"),
            *label_counts(),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def propagate_polarity(scored: DataFrame, iterations: int = 10) -> DataFrame:
    """Smooth each tag's `polarity` by label propagation over the co-occurrence graph.

    Each iteration averages a tag's own smoothed share of positive messages with the mean polarity
    of its neighbours, which are weighted by co-occurrence count.
    """
    memberships = _build_tag_memberships(scored)
    nodes = _build_tag_nodes(memberships)
    links = materialize(
        nodes.join(memberships.filter("set_size > 1")).drop("n_positive")
    )

    def run_propagation() -> DataFrame:
        polarities = nodes.table.select("tag", F.col("base_polarity").alias("polarity"))
        scratch = IterationScratch()
        for _ in range(iterations):
            with scratch.next():
                polarities = materialize(
                    _propagate_once(Lookup(polarities, "tag", nodes.size).join(links))
                )
        return polarities

    polarities, neighbour_counts = run_concurrently(
        scored.sparkSession,
        run_propagation,
        lambda: materialize(_count_neighbours(links)),
    )
    return nodes.table.join(
        neighbour_counts.join(polarities, "tag"), "tag", "left"
    ).select(
        "tag",
        F.zeroifnull("n_neighbours").alias("n_neighbours"),
        "base_polarity",
        F.coalesce("polarity", "base_polarity").alias("polarity"),
    )


def _build_tag_memberships(scored: DataFrame) -> DataFrame:
    """Return one row per `tag` in each distinct tag set, with set id, size and message counts."""
    return materialize(
        scored.groupBy(F.sort_array("tags").alias("tags"))
        .agg(F.count("*").alias("n_messages"), *label_counts())
        .withColumns(
            {"set_id": F.monotonically_increasing_id(), "set_size": F.size("tags")}
        )
        .select(
            "set_id",
            "set_size",
            "n_messages",
            "n_positive",
            F.explode("tags").alias("tag"),
        )
    )


def _build_tag_nodes(memberships: DataFrame) -> Lookup:
    """Build a lookup of `base_polarity`, total `link_weight`, `home_id` and `tag_no` by `tag`.

    `home_id` identifies a tag's largest set. Tags with the same `home_id` get consecutive `tag_no`
    values. `kin` is a hash of a tag's set ids, so tags in exactly the same sets share it.
    """
    nodes = memberships.groupBy("tag").agg(
        ((F.sum("n_positive") + 1) / (F.sum("n_messages") + 2)).alias("base_polarity"),
        F.sum(F.col("n_messages") * (F.col("set_size") - 1)).alias("link_weight"),
        F.max(F.struct("set_size", "set_id"))["set_id"].alias("home_id"),
        F.bit_xor(F.xxhash64("set_id")).alias("kin"),
    )
    sorted_nodes = nodes.repartition("home_id").sortWithinPartitions("home_id")
    return Lookup.store(
        sorted_nodes.withColumn("tag_no", F.monotonically_increasing_id()), "tag"
    )


def _count_neighbours(links: DataFrame) -> DataFrame:
    """Compute the exact `n_neighbours` per `tag` from memberships joined to their nodes.

    Neighbours in a tag's largest set (`home_id`) are counted from that set's size. Its other sets
    are unioned as bitmaps, one block of tag numbers per row, and the largest set's bits are masked
    out. This runs once per membership hash (`kin`), and the join is salted to spread the blocks of
    a large set across tasks.
    """
    block = F.expr(f"tag_no div {_BITS_PER_BLOCK}").alias("block")
    bit = F.expr(f"shiftleft(1L, int(tag_no % {_BITS_PER_BLOCK}))")
    n_slices = F.ceil(F.col("set_size") / _TAGS_PER_SLICE)
    bitmaps = links.groupBy("set_id", "set_size", block).agg(
        F.bit_or(bit).alias("bits")
    )
    largest_set_bitmaps = bitmaps.selectExpr(
        "set_id AS home_id", "block", "bits AS home_bits"
    )
    extra_neighbour_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(F.zeroifnull("home_bits"))
    )
    extra_neighbour_counts = (
        links.filter("set_id != home_id")
        .select("kin", "home_id", "set_id", "set_size")
        .distinct()
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .join(
            bitmaps.withColumn("slice", F.col("block") % n_slices), ["set_id", "slice"]
        )
        .groupBy("kin", "home_id", "block")
        .agg(F.bit_or("bits").alias("bits"))
        .join(largest_set_bitmaps, ["home_id", "block"], "left")
        .groupBy("kin", "home_id")
        .agg(F.sum(F.bit_count(extra_neighbour_bits)).alias("n_elsewhere"))
    )
    n_neighbours = (F.col("set_size") - 1 + F.zeroifnull("n_elsewhere")).alias(
        "n_neighbours"
    )
    largest_set_links = links.filter("set_id = home_id")
    return largest_set_links.join(
        extra_neighbour_counts, ["kin", "home_id"], "left"
    ).select("tag", n_neighbours)


def _propagate_once(links: DataFrame) -> DataFrame:
    """Run one propagation step, computing neighbour sums as set totals minus the tag's polarity."""
    set_totals = Lookup.store(
        links.groupBy("set_id").agg(F.sum("polarity").alias("total")), "set_id"
    )
    neighbour_mean = F.sum("pull") / F.col("link_weight")
    return (
        set_totals.join(links)
        .withColumn("pull", (F.col("total") - F.col("polarity")) * F.col("n_messages"))
        .groupBy("tag", "base_polarity", "link_weight")
        .agg(((F.col("base_polarity") + neighbour_mean) / 2).alias("polarity"))
        .select("tag", "polarity")
    )
