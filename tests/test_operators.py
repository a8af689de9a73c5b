"""Tests for skew-resistant operators, each compared with a brute-force implementation."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from moodline.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, Size
from moodline.operators.ordering import (
    add_row_index,
    add_running_totals,
    top_k_per_group,
)
from moodline.operators.timelines import RunMerger, find_gaps
from moodline.operators.windows import SlidingWindows
from moodline.session import temporary_settings
from tests.compare import get_physical_plan, rows
from tests.samples import timestamp_at

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [1, 1_000, 1_000_000])
def test_lookup_join_result_is_independent_of_broadcast_limit(spark, how, limit):
    mapping = {f"k{n}": n for n in range(100)}
    keys = (
        300 * ["k7"]
        + 200 * ["missing"]
        + 100 * [None]
        + [f"k{n}" for n in range(50, 150)]
    )
    lookup = Lookup.store(
        spark.createDataFrame([*mapping.items()], "key string, n int"), "key"
    )
    facts_df = spark.createDataFrame([(key,) for key in keys], "key string")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = lookup.join(facts_df, how)
    assert lookup.size == Size(n_rows=100, key_bytes=290)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit < 1_000_000)
    expected = (
        (key, mapping.get(key)) for key in keys if how == "left" or key in mapping
    )
    assert rows(joined_df) == rows(expected)


def test_small_fact_table_avoids_shuffling_large_lookup(spark):
    lookup = Lookup.store(spark.range(1000).withColumn("twice", 2 * F.col("id")), "id")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: 1000}):
        joined_df = lookup.join(spark.range(998, 1001), "left")
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert dict(rows(joined_df)) == {998: 1996, 999: 1998, 1000: None}


def test_row_index_follows_code_point_order_across_partitions(spark):
    words = sorted(
        {"", "Z", "é", "\N{FULLWIDTH LATIN SMALL LETTER W}", "𝐰", *map(str, range(500))}
    )
    shuffled_df = spark.createDataFrame(
        [(word,) for word in words], "word string"
    ).repartition(5)
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        indexed_df = add_row_index(shuffled_df, "word", "word_id")
    assert dict(rows(indexed_df)) == {
        word: word_id for word_id, word in enumerate(words)
    }


def test_running_totals_accumulate_across_partitions(spark):
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        running_df, grand_totals = add_running_totals(
            spark.range(300), F.desc("id"), so_far="id"
        )
    descending = range(299, -1, -1)
    assert rows(running_df) == rows(zip(descending, accumulate(descending)))
    assert grand_totals == {"so_far": sum(descending)}


def test_top_k_applies_limit_before_shuffle(spark):
    numbers_df = spark.range(100).withColumn("parity", F.col("id") % 2)
    top_k_df = top_k_per_group(numbers_df, ["parity"], [F.desc("id")], 2)
    assert rows(top_k_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "WindowGroupLimit" in get_physical_plan(top_k_df).partition("Exchange")[2]


def generate_event_times(seed: int) -> list[int]:
    rng = random.Random(seed)
    return [
        *accumulate(rng.choices([10, 30, 31, 1_500, 9_000], [9, 3, 1, 1, 1], k=400))
    ]


def test_finds_gaps_within_and_across_hours(spark):
    times_by_key = {"a": generate_event_times(1), None: generate_event_times(2)}
    events = [
        (key, timestamp_at(second))
        for key, seconds in times_by_key.items()
        for second in seconds
    ]
    gaps_df = find_gaps(
        spark.createDataFrame(events, "key string, at timestamp"), ["key"], "at", 30
    )
    assert rows(gaps_df) == rows(
        (key, timestamp_at(start), timestamp_at(end))
        for key, seconds in times_by_key.items()
        for start, end in pairwise(seconds)
        if end - start > 30
    )


def test_merges_runs_across_hours(spark):
    rng = random.Random(3)
    sides = [
        n_changes % 2
        for n_changes in accumulate(rng.random() < 0.1 for _ in range(400))
    ]
    spans = [
        ("a", timestamp_at(second), timestamp_at(second), int(side), 1)
        for second, side in zip(generate_event_times(4), sides)
    ]
    schema = "key string, first_at timestamp, last_at timestamp, side int, n int"
    merger = RunMerger(
        keys=["key"],
        continues=lambda window: F.lag("side").over(window) == F.col("side"),
        totals={"side": F.max, "n": F.sum},
    )
    merged_df = merger.across_hours(
        merger.within_hours(spark.createDataFrame(spans, schema))
    )
    runs = [list(run) for _, run in groupby(spans, key=lambda span: span[3])]
    assert rows(merged_df) == rows(
        ("a", run[0][1], run[-1][2], run[0][3], len(run)) for run in runs
    )


def test_window_includes_start_and_excludes_end(spark):
    messages = [
        (timestamp_at(0), "positive", 2),
        (timestamp_at(-0.000001), "negative", 1),
    ]
    scored_df = spark.createDataFrame(
        messages, "at timestamp, sentiment string, n_copies long"
    )
    windows = SlidingWindows(length=20, slide=10)
    counts_df = windows.count(windows.tally(scored_df, "at"))
    assert rows(counts_df) == [
        (timestamp_at(0), 0, 1),
        (timestamp_at(10), 2, 1),
        (timestamp_at(20), 2, 0),
    ]


@pytest.mark.parametrize(("length", "slide"), [(60, 25), (10, 20), (60, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(length, slide)
