"""Tests for the physical plan properties that determine how jobs scale."""

import re

from moodline.models.scoring import Scorer
from moodline.operators.corpus import analyze
from moodline.operators.features import count_terms
from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.reports.estimates import (
    estimate_delay_quantiles,
    estimate_daily_positive_share,
)
from moodline.session import temporary_settings
from moodline.sources.datasets import load
from moodline.sources.records import parse_messages, filter_valid_messages
from tests.compare import get_physical_plan


def test_scoring_shuffles_once_after_partial_aggregation(spark, odd_dir, model):
    messages_df = load(spark, odd_dir, "messages", spread=False).select(
        "message_id", "body"
    )
    plan = get_physical_plan(Scorer(model).classify(messages_df))
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    assert (
        "partial_sum" in pre_shuffle
        and "BroadcastHashJoin" in pre_shuffle
        and "Join" not in post_shuffle
    )
    assert "ReadSchema: struct<message_id:bigint,body:string>" in pre_shuffle
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Sort", plan)


def test_filter_does_not_duplicate_text_analysis(spark, odd_dir):
    counts_df = count_terms(
        analyze(load(spark, odd_dir, "messages")).filter("size(terms) > 1")
    )
    assert get_physical_plan(counts_df).count("regexp_extract_all") == 1


def test_filter_does_not_duplicate_json_parsing(spark, odd_dir):
    parsed_df = parse_messages(load(spark, odd_dir, "stream_records"))
    n_parse_calls = get_physical_plan(parsed_df).count("from_json")
    assert (
        get_physical_plan(filter_valid_messages(parsed_df, "posted_at")).count(
            "from_json"
        )
        == n_parse_calls
    )


def test_sampling_runs_before_text_analysis(spark, odd_dir, model):
    plan = get_physical_plan(
        estimate_daily_positive_share(load(spark, odd_dir, "messages"), Scorer(model))
    )
    assert plan.index("regexp_extract_all") < plan.index("xxhash64")


def test_delay_report_prunes_body_column_and_pushes_down_filter(spark, odd_dir):
    plan = get_physical_plan(
        estimate_delay_quantiles(load(spark, odd_dir, "messages", spread=False))
    )
    assert "body" not in plan and "PushedFilters: [IsNotNull(posted_at)]" in plan


def test_large_model_scoring_does_not_materialize_row_per_token(spark, model):
    texts_df = spark.range(50).selectExpr(
        "id", "repeat('good bad train rainy smiles ', 40) AS body"
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: 300}):
        scored_df = Scorer(model).classify(texts_df)
    staged_files = set(scored_df.inputFiles()) - set(model.table.inputFiles())
    assert "SortMergeJoin" in get_physical_plan(scored_df)
    assert sum(spark.read.parquet(file).count() for file in staged_files) == 50 + 5
