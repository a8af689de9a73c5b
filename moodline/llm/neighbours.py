"""Approximate nearest neighbours by inner product: multiprobe LSH, then exact reranking.

Buckets are partitioned into cells, and a query is routed only to the cells whose buckets it probes.
A search takes two passes. The first uses a few probes to get a lower bound on each query's k-th
best score. This bounds the distance to any better neighbour, which determines how many probes the
second pass needs to reach the target recall.

Only short probe sequences are enumerated. A query that needs more probes is sent to all cells with
just a distance limit, and each cell computes which of its buckets are within that limit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodline.llm.batches import to_list_array, numbers
from moodline.llm.frames import Tiling, prepare_python_tasks, store, uniform_hash
from moodline.llm.multiprobe import HashTables
from moodline.operators.ordering import top_k_per_group
from moodline.storage.scratch import materialize, materialize_with_totals

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBE_PLAN_SCHEMA = "scale double, cost_limit double, visits array<struct<cell: bigint, buckets: array<bigint>>>"
_FIRST_PROBES_PER_TABLE = 8
_MAX_LISTED_PROBES = 256
_QUERIES_PER_STEP = 256
_VALUES_PER_STEP = 1 << 16
_VALUES_PER_TILE = 1 << 22
_MAX_TILE_ROWS = 1 << 16
_MAX_PENDING_PAIRS = 1 << 18
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of materialized vectors, each with its bucket in every hash table."""

    rows: DataFrame
    prober: "_Prober"
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_tables: int = 4,
        rows_per_bucket: int = 128,
        sample_size: int = 4096,
        tile_rows: int | None = None,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index every row's `embedding` by its `vec_id`. No other columns are read.

        A row is skipped if its id is null, or its vector is null, zero or has null or non-finite
        values. Vectors of different lengths are compared as if padded with zeros.

        Args:
            sample_size: Maximum rows sampled to fit the centre and scale of the hash functions.
            tile_rows: Approximate limit on the vectors, and on the queries, that one task compares
                at once. The default keeps each side within 32 MiB.
        """
        prepare_python_tasks(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, n_dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        oversampled = valid_vectors.where(
            uniform_hash("vec_id", "embedding") * n_rows < 2 * sample_size
        )
        sample = (
            oversampled.orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(sample_size)
            .toArrow()
        )
        points = _to_matrix(sample["embedding"], n_dimensions or 1)
        n_buckets = max(n_rows / rows_per_bucket, 1)
        points = points if len(points) else np.zeros((1, points.shape[1]))
        tables = HashTables.fit(points, n_tables, n_buckets, seed)

        def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _to_matrix(batch["embedding"], len(tables.centre))
                buckets = to_list_array(
                    tables.buckets(matrix).ravel(), np.full(len(batch), n_tables)
                )
                radii = np.linalg.norm(matrix - tables.centre, axis=1)
                batch = batch.append_column("buckets", buckets)
                yield batch.append_column("radius", pa.array(radii))

        schema = f"{valid_vectors.schema.toDDL()}, buckets array<bigint>, radius double"
        indexed, totals = materialize_with_totals(
            valid_vectors.mapInArrow(add_buckets, schema), radius=F.max("radius")
        )
        tile_rows = tile_rows or min(
            math.ceil(_VALUES_PER_TILE / points.shape[1]), _MAX_TILE_ROWS
        )
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        n_cells = max(math.ceil(2 * n_rows * n_tables / tile_rows), n_cores) | 1
        return cls(
            indexed, _Prober(tables, float(totals.get("radius", 0)), n_cells), tile_rows
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
        """Return the approximate top `k` indexed rows by inner product for each query.

        Queries have the same columns and validity rules as in `build`. The result has `query_id`,
        a 1-based `rank`, `vec_id` and the exact `score` in double precision. A query never matches
        its own id, and ties go to the smaller id. Each query gets `k` rows if that many exist. Rows
        that share an id count once, with their best score.

        Args:
            recall: Minimum probability of finding a true neighbour. With 1, all rows are compared.
        """
        valid_queries = (
            _filter_valid_vectors(queries)
            .toDF("query_id", "embedding")
            .withColumn("floor", F.lit(-math.inf))
        )
        candidates = self._contenders(k)
        matches = self._visit(
            candidates, valid_queries, k, None if recall < 1 else recall
        )
        if recall < 1:
            first_pass = materialize(_merge_top_k(matches, k))
            kth_scores = first_pass.where(F.col("rank") == k).select(
                "query_id", "score"
            )
            bounded = valid_queries.join(kth_scores, "query_id", "left")
            bounded = bounded.withColumn("floor", F.coalesce("score", "floor")).drop(
                "score"
            )
            matches = self._visit(candidates, bounded, k, recall).union(
                first_pass.drop("rank")
            )
        return _merge_top_k(matches, k)

    def measure_recall(
        self, queries: DataFrame, k: int, recall: float = 0.97
    ) -> float | None:
        """Return the fraction of brute-force matches that `search` finds, or None if none exist."""
        matches = self.search(queries, k, recall).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        compared = self.search(queries, k, 1).join(
            matches, ["query_id", "vec_id"], "left"
        )
        return compared.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]

    def _contenders(self, k: int) -> DataFrame:
        """Return the indexed rows that can appear in any query's top `k`.

        Duplicate vectors tie for every query, so only their `k` + 1 smallest ids are needed; one
        of those may be the query's own. This avoids all-pairs comparisons among duplicates.
        """
        hashed = self.rows.withColumn("content", F.xxhash64("embedding"))
        hot_keys = store(
            hashed.groupBy("content")
            .count()
            .where(F.col("count") > k + 1)
            .drop("count")
        )
        if not hot_keys.n_rows:
            return self.rows
        duplicates, others = (
            hashed.join(hot_keys.for_join(), "content", how) for how in ("semi", "anti")
        )
        duplicates = duplicates.dropDuplicates(["vec_id", "embedding"])
        capped = materialize(
            top_k_per_group(duplicates, ["embedding"], ["vec_id"], k + 1).drop("place")
        )
        return others.unionByName(capped)

    def _visit(
        self, candidates: DataFrame, queries: DataFrame, k: int, recall: float | None
    ) -> DataFrame:
        """Probe each query's buckets, and return its top `k` matches per tile."""
        prober = self.prober
        routed = self._route(queries, recall)

        def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _Tile(query_table, vector_table, prober, k).best()

        bucketed = candidates.select(
            "vec_id", "embedding", F.explode("buckets").alias("bucket")
        )
        bucketed = bucketed.withColumn("cell", F.col("bucket") % prober.n_cells)
        tiling = Tiling.plan(routed, bucketed, "cell", F.lit(1), self.tile_rows)
        left = tiling.left(routed, "query_id")
        right = tiling.right(bucketed, "vec_id")
        return tiling.apply(left, right, search_tile, _MATCH_SCHEMA)

    def _route(self, queries: DataFrame, recall: float | None) -> DataFrame:
        """Return one row per query and target `cell`, with the probe plan for that cell."""
        prober = self.prober
        plan_type = to_arrow_type(StructType.fromDDL(_PROBE_PLAN_SCHEMA))

        def add_probe_plans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_STEP):
                    chunk = batch.slice(start, _QUERIES_PER_STEP)
                    vectors = _to_matrix(chunk["embedding"], prober.n_dimensions)
                    pairs = zip(vectors, numbers(chunk["floor"]))
                    plans = [
                        prober.route(vector, min_score, recall)
                        for vector, min_score in pairs
                    ]
                    for field, values in zip(
                        plan_type, pa.array(plans, plan_type).flatten()
                    ):
                        chunk = chunk.append_column(field, values)
                    yield chunk

        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        repartitioned = queries.repartition(
            max(n_cores, len(self.rows.inputFiles())), "query_id"
        )
        schema = f"{queries.schema.toDDL()}, {_PROBE_PLAN_SCHEMA}"
        planned = materialize(repartitioned.mapInArrow(add_probe_plans, schema))
        exploded = planned.select(
            *queries.columns, "scale", "cost_limit", F.inline_outer("visits")
        )
        all_cells = F.sequence(F.lit(0).cast("bigint"), F.lit(prober.n_cells - 1))
        cells = F.when(F.col("cell").isNull(), all_cells).otherwise(F.array("cell"))
        return exploded.withColumn("cell", F.explode(cells))


class _ProbePlan(NamedTuple):
    """The buckets to probe for a query, listed in `visits` as (cell, buckets) pairs.

    If `visits` is None, all buckets within `cost_limit` of the query scaled by `scale` are probed.
    """

    scale: float = 0.0
    cost_limit: float = math.inf
    visits: list[tuple[int, list[int]]] | None = None


@dataclass(frozen=True)
class _Prober:
    """Selects the buckets to probe. All indexed vectors are within `radius` of the centre."""

    tables: HashTables
    radius: float
    n_cells: int

    @property
    def n_dimensions(self) -> int:
        return len(self.tables.centre)

    def route(
        self, query: np.ndarray, min_score: float, recall: float | None
    ) -> _ProbePlan:
        """Plan probes to reach `recall` for rows above `min_score`, or first-pass probes if None."""
        norm = math.hypot(*query)
        if not 0 < norm * self.radius < math.inf or (
            recall and not math.isfinite(min_score)
        ):
            return _ProbePlan()
        direction = query / norm
        if recall is None:
            probes = self.tables.probes(direction * self.tables.deviation, self.radius)
            n_probes = _FIRST_PROBES_PER_TABLE * len(self.tables.shifts)
            return self._listed([bucket for bucket, _ in islice(probes, n_probes)])
        min_cosine = np.clip(
            (min_score - query @ self.tables.centre) / norm / self.radius, 0, 1 - 1e-6
        )
        point = direction * min_cosine * self.radius
        search_radius = self.radius * math.sqrt(1 - min_cosine**2)
        buckets = []
        for bucket, expected_recall in islice(
            self.tables.probes(point, search_radius), _MAX_LISTED_PROBES
        ):
            buckets.append(bucket)
            if expected_recall >= recall:
                return self._listed(buckets)
        return _ProbePlan(
            min_cosine * self.radius / norm,
            self.tables.cost_limit(point, search_radius, recall),
        )

    def _listed(self, buckets: list[int]) -> _ProbePlan:
        by_cell = defaultdict(list)
        for bucket in buckets:
            by_cell[bucket % self.n_cells].append(bucket)
        return _ProbePlan(visits=list(by_cell.items()))


class _Tile:
    """A batch of queries and vectors from one cell. A query scores only the buckets it probes."""

    def __init__(
        self, query_table: pa.Table, vector_table: pa.Table, prober: _Prober, k: int
    ):
        vector_table = vector_table.sort_by(
            [("bucket", "ascending"), ("vec_id", "ascending")]
        )
        self._k = k
        self._query_ids = numbers(query_table["query_id"])
        self._floors = numbers(query_table["floor"])
        self._vec_ids = numbers(vector_table["vec_id"])
        self._buckets = numbers(vector_table["bucket"])
        self._queries = _to_matrix(query_table["embedding"], prober.n_dimensions)
        self._vectors = _to_matrix(vector_table["embedding"], prober.n_dimensions)
        self._magnitudes = np.abs(self._queries).sum(axis=1)
        self._tables = prober.tables
        self._wanted = query_table["buckets"].combine_chunks()
        self._scales = numbers(query_table["scale"])
        self._cost_limits = numbers(query_table["cost_limit"])

    def best(self) -> pa.Table:
        """Return each query's top `k` matches that reach its minimum score (`floor`)."""
        matches = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        pending, n_pending = [], 0
        for query_idx, row_slice in self._probed():
            if (pairs := self._shortlist(query_idx, row_slice)).size:
                pending.append(pairs)
                n_pending += pairs.shape[1]
            if n_pending > max(_MAX_PENDING_PAIRS, len(matches[0]) // 2):
                matches = self._merge(matches, pending)
                pending, n_pending = [], 0
        if pending:
            matches = self._merge(matches, pending)
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    def _probed(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield batches of query indices, each with the row slice of a bucket that they probe."""
        for bucket, query_idx in chain(self._listed(), self._unlisted()):
            row_start, row_end = np.searchsorted(self._buckets, [bucket, bucket + 1])
            batch_size = max(
                _VALUES_PER_STEP // max(row_end - row_start, self._queries.shape[1]), 32
            )
            for start in range(0, len(query_idx), batch_size):
                yield query_idx[start : start + batch_size], slice(row_start, row_end)

    def _listed(self) -> Iterator[tuple[int, np.ndarray]]:
        buckets = numbers(self._wanted.flatten())
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        query_idx = numbers(self._wanted.value_parent_indices())[order]
        for bucket in np.intersect1d(buckets, self._buckets):
            yield bucket, query_idx[
                slice(*np.searchsorted(buckets, [bucket, bucket + 1]))
            ]

    def _unlisted(self) -> Iterator[tuple[int, np.ndarray]]:
        query_idx = np.flatnonzero(numbers(self._wanted.is_null()))
        points = self._queries[query_idx]
        limits = self._cost_limits[query_idx]
        points *= self._scales[query_idx, None]
        for bucket, in_range in self._tables.within_limits(
            points, limits, np.unique(self._buckets)
        ):
            yield bucket, query_idx[in_range]

    def _shortlist(self, query_idx: np.ndarray, row_slice: slice) -> np.ndarray:
        """Select top-k candidate pairs by matrix product, allowing for inconsistent rounding."""
        vectors = self._vectors[row_slice]
        ids = self._vec_ids[row_slice]
        scores = self._queries.take(query_idx, axis=0) @ vectors.T
        tolerance = (
            _ROUNDING_TOLERANCE
            * self._magnitudes[query_idx]
            * max(vectors.max(), -vectors.min())
        )
        is_candidate = scores >= (self._floors[query_idx] - tolerance)[:, None]
        n_best = self._k + 1 + np.count_nonzero(ids[1:] == ids[:-1])
        if np.count_nonzero(is_candidate) > n_best * len(query_idx):
            cutoffs = np.partition(scores, -n_best, axis=1)[:, -n_best]
            is_candidate &= scores >= (cutoffs - tolerance)[:, None]
        query_offsets, row_offsets = np.divmod(np.flatnonzero(is_candidate), len(ids))
        return np.stack([query_idx[query_offsets], row_offsets + row_slice.start])

    def _merge(
        self, matches: tuple, pending: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Rerank the pending candidate pairs and merge them into the current top `k` matches."""
        pairs = np.hstack(pending)
        n_chunks = math.ceil(pairs.shape[1] * self._queries.shape[1] / _VALUES_PER_STEP)
        scored = (
            self._rerank(*chunk) for chunk in np.array_split(pairs, n_chunks, axis=1)
        )
        return self._top(*map(np.concatenate, zip(matches, *scored)))

    def _rerank(
        self, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute inner products in a fixed summation order, so equal vectors get equal scores."""
        scores = np.zeros(len(query_idx))
        scores += np.cumsum(self._queries[query_idx] * self._vectors[row_idx], axis=1)[
            :, -1
        ]
        return self._query_ids[query_idx], self._vec_ids[row_idx], scores

    def _top(self, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        query_ids, vec_ids, scores = columns
        order = np.lexsort((-scores, vec_ids, query_ids))
        is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        order = order[query_ids[order] != vec_ids[order]]
        order = order[np.lexsort((-scores[order], query_ids[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        return tuple(column[order[ranks < self._k]] for column in columns)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .where(is_valid)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding rows to `n_dimensions`."""
    sizes = numbers(pc.list_value_length(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=n_dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = numbers(
        pc.list_flatten(vectors)
    )
    return matrix[:, :n_dimensions]


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches across hash tables and keep the top `k` per query."""
    merged = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(merged, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
