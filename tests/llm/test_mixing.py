import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.llm import queries
from moodline.llm.block_quotas import SplittingTree, allocate_capped_shares
from moodline.llm.mixing import Mixer
from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.session import temporary_settings
from tests.compare import get_physical_plan, rows, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

DOCUMENTS = [
    (n, generate_text(n, 5 + n % 40), "aa", "ABaaa"[n % 5]) for n in range(150)
] + EDGE_CASE_DOCUMENTS


def compute_expected_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)
    }, {}
    while True:
        scale = (source_sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            name: 3 * source_sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * source_sizes[name]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_meets_targets(usage: list[tuple], records: list[tuple]) -> None:
    source_by_doc = {}
    source_sizes = Counter()
    sampled_by_source = Counter()
    for doc_id, text, _, source, *_ in records:
        source_by_doc[doc_id, len(words(text))] = source
        source_sizes[source] += len(words(text))
    targets = compute_expected_targets(source_sizes)
    assert len(usage) == len(records)
    for doc_id, size, source_size, target, n_sampled, *_ in usage:
        source = source_by_doc[doc_id, size]
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= n_sampled <= 3 * size
        sampled_by_source[source] += n_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_redistributes_excess_quota_from_capped_sources():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 0], [10, 50, 99, 99]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [10, 20]) == [10, 20]


def test_shards_are_balanced_disjoint_and_cover_exact_quotas():
    tree = SplittingTree(
        np.array([95, 0, 300, 7]), np.array([230, 0, 41, 21]), 10, 7, seed=0
    )
    shards = [list(tree.blocks(shard)) for shard in range(7)]
    n_blocks = {
        (0, 0): 10,
        (0, 1): 10,
        (0, 2): 4,
        (2, 0): 5,
        (3, 0): 1,
        (3, 1): 1,
        (3, 2): 1,
    }
    expected = [(*key, n) for key, count in n_blocks.items() for n in range(count)]
    assert sorted(sum(shards, [])) == expected
    assert {len(blocks) for blocks in shards} == {4, 5}


def test_shard_is_a_hypergeometric_sample():
    quotas = np.array([300, 700])
    samples = [
        SplittingTree(quotas, quotas, 1, 5, seed).draw(3)[1][0] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_edge_case_rows_meet_targets_regardless_of_row_order(spark):
    mixer = Mixer(queries.alternating_weights, block_words=50, min_shards=5)
    input_df = with_conflicting_columns(documents(spark, DOCUMENTS))
    mix = mixer.mix(input_df)
    usage = rows(mix.usage())
    assert_meets_targets(usage, DOCUMENTS)
    assert (
        rows(mixer.mix(documents(spark, DOCUMENTS[::-1]).repartition(4)).usage())
        == usage
    )

    assert mix.documents().columns == input_df.columns
    output_counts = Counter()
    reported_counts = Counter()
    for doc_id, text in rows(mix.documents().select("doc_id", "text")):
        output_counts[doc_id] += len(words(text))
    for doc_id, _, _, _, n_words, *_ in usage:
        reported_counts[doc_id] += n_words
    assert output_counts == reported_counts


def test_interleaves_whole_documents_by_source_weight(spark):
    mixer = Mixer({"A": 1, "a": 2}, whole_documents=True, block_words=30, min_shards=2)
    mixed = mixer.mix(documents(spark, DOCUMENTS[:150])).documents().collect()
    assert {tuple(row[:4]) for row in mixed} <= set(DOCUMENTS)
    budget = sum(len(words(row[1])) for row in DOCUMENTS[:150])
    for source, share in (("A", 1 / 3), ("a", 2 / 3), ("B", 0)):
        n_words = sum(len(words(row.text)) for row in mixed if row.source == source)
        assert abs(n_words - share * budget) <= 23
    assert sum(a.source != b.source for a, b in zip(mixed, mixed[1:])) > len(mixed) / 3


@pytest.mark.parametrize(("limit", "n_shuffles"), [(1 << 20, 1), (0, 3)])
def test_output_is_partitioned_by_shard_and_sorted_by_position(
    spark, limit, n_shuffles
):
    mixer = Mixer(queries.alternating_weights, block_words=50, min_shards=11)
    mix = mixer.mix(documents(spark, DOCUMENTS[:150]))
    expected = (
        mix.draws.orderBy("shard", "position").select("shard", "doc_id").collect()
    )
    settings = {
        BROADCAST_LIMIT_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        mixed_df = mix.documents()
        # Without a broadcast join, `mix.draws` is shuffled once and the texts twice.
        assert (
            len(re.findall(r"\bExchange [a-z]", get_physical_plan(mixed_df)))
            == n_shuffles
        )
        assert mixed_df.select(F.spark_partition_id(), "doc_id").collect() == expected


def test_handles_empty_input(spark):
    mix = Mixer(queries.alternating_weights).mix(documents(spark, []))
    assert mix.usage().count() == mix.documents().count() == 0


def test_source_mix_query_meets_targets(spark, small_dir):
    usage = rows(queries.source_mix(spark, small_dir))
    assert_meets_targets(usage, read_table_rows(small_dir, "documents"))
