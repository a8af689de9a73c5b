import pytest
from pyspark.sql import functions as F

from moodline.llm.id_bitmaps import (
    block_bitmap,
    id_block,
    join_ids,
    bitmap_contains_id,
    with_folded_bitmaps,
)
from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.session import temporary_settings
from tests.compare import get_physical_plan, rows
from tests.llm.samples import table

MEMBER_IDS = [-(2**63), -65, -64, -1, 0, 0, 63, 64, 1 << 33, 2**63 - 1]
NON_MEMBER_IDS = [1 - 2**63, -63, -2, 1, 62, 65, 128, 1 << 34, 2**63 - 2]


def ids(spark, values):
    return table(spark, [(value,) for value in values], "doc_id bigint")


def override_size_limit(spark, n_bytes):
    settings = {
        BROADCAST_LIMIT_SETTING: n_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return temporary_settings(spark, settings)


@pytest.mark.parametrize("n_bytes", [1, 1 << 20])
def test_bitmap_semi_and_anti_joins_are_exact(spark, n_bytes):
    input_df = ids(spark, [*MEMBER_IDS, *NON_MEMBER_IDS, None])
    lookup_df = ids(spark, [*MEMBER_IDS, None, 7])
    with override_size_limit(spark, n_bytes):
        assert rows(join_ids(input_df, lookup_df, "semi")) == rows(zip(MEMBER_IDS))
        assert rows(join_ids(input_df, lookup_df, "anti")) == rows(
            zip([*NON_MEMBER_IDS, None])
        )


def test_consecutive_ids_fit_broadcast_limit_of_one_byte_per_id(spark):
    input_df = spark.range(6400).toDF("doc_id")
    with override_size_limit(spark, 6400):
        unmatched_df = join_ids(input_df, input_df.filter("doc_id % 3 > 0"), "anti")
        assert "hashpartitioning" not in get_physical_plan(unmatched_df)
        assert rows(unmatched_df) == rows(zip(range(0, 6400, 3)))


@pytest.mark.parametrize(("n_bytes", "n_slots"), [(1, 1), (64 * 4, 3)])
def test_folded_bitmaps_fit_size_limit_without_false_negatives(spark, n_bytes, n_slots):
    bitmaps_df = ids(spark, MEMBER_IDS).groupBy(id_block()).agg(block_bitmap())
    with override_size_limit(spark, n_bytes):
        joined_df = with_folded_bitmaps(
            ids(spark, [*MEMBER_IDS, *NON_MEMBER_IDS, None]), bitmaps_df, ["held"]
        )
        assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert spark.read.parquet(*joined_df.inputFiles()).count() <= n_slots
    assert joined_df.count() == len(MEMBER_IDS) + len(NON_MEMBER_IDS) + 1
    assert {
        doc_id
        for doc_id, _ in rows(joined_df.filter(bitmap_contains_id(F.col("held"))))
    } >= set(MEMBER_IDS)
