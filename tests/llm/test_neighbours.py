import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.llm import neighbours, queries
from moodline.llm.multiprobe import HashTables
from moodline.llm.neighbours import VectorIndex
from moodline.storage.scratch import materialize
from tests.compare import rows, read_table_rows
from tests.llm.samples import table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    records: list[tuple], k: int, query_modulus: int
) -> list[tuple]:
    results = []
    for query_id, query, *_ in (row for row in records if row[0] % query_modulus == 0):
        products = (
            (n, (a * b for a, b in zip(query, vector))) for n, vector, *_ in records
        )
        scored = sorted(
            (-[*accumulate(terms)][-1], n) for n, terms in products if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return rows(results)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    hits = {(query_id, *rest) for query_id, _, *rest in actual}
    return np.mean([(query_id, *rest) in hits for query_id, _, *rest in expected])


def test_probes_visit_each_bucket_once_in_distance_order():
    rng = np.random.default_rng(1)
    tables = HashTables.fit(rng.normal(size=(99, 8)), 2, 16, seed=0)
    point = rng.normal(size=8)
    buckets, probabilities = zip(*tables.probes(point, scatter=2.0))
    assert sorted(buckets) == list(range(2 * 4**3))
    projected = tables.projections @ point + tables.shifts
    distances = []
    for bucket in buckets:
        slots = bucket // 4 ** np.arange(3) % 4
        bounds = np.where(slots > 0, slots, -np.inf), np.where(
            slots < 3, slots + 1, np.inf
        )
        distances.append(
            math.dist(
                projected[bucket // 64], np.clip(projected[bucket // 64], *bounds)
            )
        )
    assert (np.diff(distances) > -1e-12).all()
    assert list(probabilities) == sorted(probabilities) and probabilities[
        -1
    ] == pytest.approx(1)


def test_estimated_hit_probability_matches_observed_rate():
    rng = np.random.default_rng(2)
    tables = HashTables.fit(rng.normal(size=(99, 400)), 3, 99, seed=0)
    point = rng.normal(size=400)
    neighbour_buckets = tables.buckets(
        tables.centre + point + rng.normal(size=(3000, 400)) / 2
    )
    buckets, probabilities = zip(*tables.probes(point, scatter=10.0))
    for n_probes in (5, 30, 100):
        hit_rate = np.isin(neighbour_buckets, buckets[:n_probes]).any(axis=1).mean()
        assert hit_rate == pytest.approx(probabilities[n_probes - 1], abs=0.06)


@pytest.mark.parametrize("wanted", [0.5, 0.97, 0.999])
def test_cost_limit_covers_required_probes_with_low_overhead(wanted):
    rng = np.random.default_rng(5)
    tables = HashTables.fit(rng.normal(size=(99, 32)), 4, 300, seed=0)
    point = rng.normal(size=32) / 2
    buckets, probabilities = map(np.array, zip(*tables.probes(point, scatter=5.0)))
    required = set(buckets[: np.searchsorted(probabilities, wanted) + 1])
    limits = np.array([tables.cost_limit(point, 5.0, wanted), math.inf])
    queries_by_bucket = dict(
        tables.within_limits(np.array([point, point]), limits, buckets)
    )
    covered, unlimited = (
        {bucket for bucket in queries_by_bucket if n in queries_by_bucket[bucket]}
        for n in range(2)
    )
    assert required <= covered and len(covered) <= 1.1 * len(required)
    assert unlimited == set(range(tables.buckets_per_table))


def test_materialized_query_size_is_bounded_regardless_of_probe_count(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    points = np.random.default_rng(6).normal(size=(2000, 32)).astype(np.float32)
    records = list(enumerate(points.tolist()))
    vectors_df = table(spark, records, SCHEMA)
    index = VectorIndex.build(vectors_df, rows_per_bucket=2)
    actual = rows(index.search(vectors_df.filter("vec_id % 100 = 0"), 10))
    assert recall(actual, brute_force_neighbours(records, 10, 100)) >= 0.95
    max_buckets = F.max(F.size(F.flatten("visits.buckets")))
    sizes = [
        df.agg(max_buckets).first()[0] or 0
        for df in materialized_dfs
        if "visits" in df.columns
    ]
    assert len(sizes) == 2 and max(sizes) <= 256


def test_recall_with_clusters_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(3)
    centres = 2 + rng.normal(size=(12, 16))
    points = centres[rng.integers(12, size=900)] + rng.normal(size=(900, 16))
    points = (points * rng.lognormal(0, 0.4, (900, 1))).astype(np.float32)
    points[::3] = -points[0]
    records = list(enumerate(points.tolist()))
    vectors_df = table(spark, records, SCHEMA)
    index = VectorIndex.build(vectors_df, rows_per_bucket=16, tile_rows=128)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_neighbours(records, 10, 20)
    assert rows(index.search(queries_df, 10, recall=1)) == expected
    assert index.measure_recall(queries_df, 10) >= 0.95


def test_only_lowest_ids_of_duplicate_vectors_are_candidates(spark):
    points = np.random.default_rng(4).normal(size=(300, 4)).astype(np.float32)
    points[::2] = 3.0
    records = list(enumerate(points.tolist()))
    vectors_df = table(spark, records + records[:9], SCHEMA)
    index = VectorIndex.build(vectors_df)
    assert index.rows.count() == 309
    duplicates_df = index._contenders(3).filter("vec_id % 2 = 0").select("vec_id")
    assert rows(duplicates_df) == [(0,), (2,), (4,), (6,)]
    assert rows(index.search(vectors_df, 3, recall=1)) == brute_force_neighbours(
        records, 3, 1
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (-20, [-1.0, -0.5]),
        (3, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (40, [4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    invalid_rows = [
        (100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows * 2 + invalid_rows, SCHEMA)
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert rows(result_df) == brute_force_neighbours(valid_rows, 20, 20)


def test_handles_empty_index(spark):
    index = VectorIndex.build(table(spark, [], SCHEMA))
    assert index.search(table(spark, [(1, [1.0, 2.0])], SCHEMA), 3).count() == 0


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, small_dir):
    actual = rows(queries.nearest_neighbours(spark, small_dir))
    expected = brute_force_neighbours(read_table_rows(small_dir, "embeddings"), 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
