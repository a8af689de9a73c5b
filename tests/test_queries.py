"""Compare every query that has an exact result with its reference SQL on several datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.plans import diagnostics, evaluation, features, models, reports, streams
from tests import samples
from tests.catalog import EXPECTED_SQL
from tests.compare import assert_matches_sql

MISSING_LABEL_QUERIES = (
    features.class_priors,
    features.term_chi_square,
    models.train_sentiment_model,
    models.score_messages,
    diagnostics.explain_predictions,
    diagnostics.term_drift,
    evaluation.roc_curve,
    streams.run_sentiment_stream,
    streams.stream_event_time_counts,
    streams.stream_top_terms,
)
LARGE_LOOKUP_QUERIES = (
    features.message_vectors,
    models.score_messages,
    reports.phrases_by_sentiment,
    streams.stream_classify_messages,
)
QUERIES_BY_TABLES = {
    "odd_rows": EXPECTED_SQL,
    "generated": EXPECTED_SQL,
    "one_label": MISSING_LABEL_QUERIES,
    "no_label": MISSING_LABEL_QUERIES,
    "no_rows": MISSING_LABEL_QUERIES,
    "beyond_broadcast": LARGE_LOOKUP_QUERIES,
}
CASES = [
    (dataset, query)
    for dataset, queries in QUERIES_BY_TABLES.items()
    for query in queries
]


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory, odd_dir, small_dir) -> dict[str, str]:
    def write_dataset(tables: dict) -> str:
        return samples.write_tables(tmp_path_factory.mktemp("tables"), **tables)

    return {
        "odd_rows": odd_dir,
        "generated": small_dir,
        "one_label": write_dataset(samples.build_single_label_tables("positive")),
        "no_label": write_dataset(samples.build_single_label_tables("neutral")),
        "no_rows": write_dataset({}),
        "beyond_broadcast": odd_dir,
    }


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""
    low_broadcast_session = spark.newSession()
    low_broadcast_session.conf.set(BROADCAST_LIMIT_SETTING, 1000)

    def check_query(dataset: str, query) -> None:
        session = low_broadcast_session if dataset == "beyond_broadcast" else spark
        data_dir = data_dirs[dataset]
        assert_matches_sql(query(session, data_dir), EXPECTED_SQL[query], data_dir)

    callspecs = (
        item.callspec for item in request.session.items if item.parent is request.node
    )
    cases = [
        (callspec.params["tables"], callspec.params["query"]) for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_matches_reference_sql(checks, tables, query):
    checks[tables, query].result()
