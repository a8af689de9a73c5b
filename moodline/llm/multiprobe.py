"""p-stable LSH tables (Datar et al., 2004) with multi-probe ordering (Lv et al., 2007).

Inner product search needs no transformation into another space here. Centring the vectors preserves
a query's ranking. If a centred vector has the component `reach` along the query direction, its
Gaussian projections are distributed around those of the point `reach * direction`, with a spread
bounded by the largest vector norm. That point is hashed, and buckets are probed by distance to it.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Each hash function has four slots, 1.5 standard deviations wide except for the unbounded outer two.
# This gives an average collision probability of 1 in 2.55 per function.
_N_SLOTS = 4
_SLOT_WIDTH = 1.5
_SPLIT_PER_FUNCTION = 2.55
_MAX_FUNCTIONS = 28
_SLOT_EDGES = np.array([-np.inf, *range(1, _N_SLOTS), np.inf])
_N_LEVELS = 256
_COSTS_PER_STEP = 1 << 20

_erf = np.vectorize(math.erf, otypes=[float])


@dataclass(frozen=True)
class HashTables:
    """LSH tables whose keys concatenate several hash values floor(a . (v - centre) / width + b).

    Attributes:
        deviation: The RMS distance of the vectors from the centre, which sets the slot width.
        projections: The Gaussian vectors a / width, indexed by table and hash function.
        shifts: The uniform offsets b.
    """

    centre: np.ndarray
    deviation: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_tables: int, n_buckets: float, seed: int
    ) -> "HashTables":
        """Fit random tables that each spread data like `sample` over about `n_buckets` buckets."""
        centre = sample.mean(axis=0)
        deviation = math.sqrt(sample.var(axis=0).sum()) or 1.0
        n_functions = min(
            max(round(math.log(n_buckets, _SPLIT_PER_FUNCTION)), 2), _MAX_FUNCTIONS
        )
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((n_tables, n_functions, len(centre)))
        shifts = (_N_SLOTS - 1) / 2 + rng.random((n_tables, n_functions))
        return cls(centre, deviation, projections / (_SLOT_WIDTH * deviation), shifts)

    @property
    def buckets_per_table(self) -> int:
        """Number of buckets per table. Bucket IDs of table `t` start at `t * buckets_per_table`."""
        return _N_SLOTS ** self.shifts.shape[1]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in each table."""
        n_tables, n_functions = self.shifts.shape
        projected = (
            np.einsum("vd,tfd->vtf", vectors - self.centre, self.projections)
            + self.shifts
        )
        slots = np.clip(np.nan_to_num(projected), 0, _N_SLOTS - 1).astype(np.int64)
        local_ids = slots @ _N_SLOTS ** np.arange(n_functions)
        return local_ids + np.arange(n_tables) * self.buckets_per_table

    def probes(self, point: np.ndarray, scatter: float) -> Iterator[tuple[int, float]]:
        """Yield the buckets of all tables in order of increasing distance from a centred point.

        Each bucket is paired with the cumulative probability of finding a vector at distance
        `scatter` from the point. Probes perturb the point's own bucket by moving some hash functions
        to other slots. A heap generates the perturbations lazily, each from an earlier one.
        """
        all_costs, all_probs = self._slots(point, scatter)
        keys = np.outer(
            _N_SLOTS ** np.arange(self.shifts.shape[1]), range(_N_SLOTS)
        ).tolist()

        heap, perturbations = [], []
        for table, (costs, probs) in enumerate(
            zip(all_costs.tolist(), all_probs.tolist())
        ):
            ranked_slots = [sorted(zip(*slots)) for slots in zip(costs, keys, probs)]
            nearest = [slots[0] for slots in ranked_slots]
            bucket = table * self.buckets_per_table + sum(key for _, key, _ in nearest)
            heap.append(
                (0.0, bucket, math.prod(p for *_, p in nearest), table, -1, 0, None)
            )
            perturbations.append(sorted(map(_perturbations, ranked_slots)))

        def push_probe(
            base: tuple[float, int, float], table: int, function: int, rank: int
        ) -> None:
            if function < len(perturbations[table]) and rank < _N_SLOTS - 1:
                cost, key_delta, prob_ratio = perturbations[table][function][rank]
                perturbed = (base[0] + cost, base[1] + key_delta, base[2] * prob_ratio)
                heapq.heappush(heap, (*perturbed, table, function, rank, base))

        miss_probs = [1.0] * len(perturbations)
        while heap:
            cost, bucket, prob, table, function, rank, base = heapq.heappop(heap)
            miss_probs[table] -= prob
            yield bucket, 1 - math.prod(miss_probs)
            push_probe((cost, bucket, prob), table, function + 1, 0)
            if base:
                push_probe(base, table, function, rank + 1)
                if rank == 0:
                    push_probe(base, table, function + 1, 0)

    def cost_limit(
        self, point: np.ndarray, scatter: float, target_recall: float
    ) -> float:
        """Return an upper bound on the bucket cost that `probes` needs to reach `target_recall`.

        A bucket's cost is its squared distance from the point, summed over the hash functions, so
        the cost distribution is computed by convolution without enumerating buckets. Costs are
        rounded up to discrete levels, first coarse and then fine, which can only add probes.
        """
        costs, probs = self._slots(point, scatter)
        n_tables, n_functions = self.shifts.shape
        tables = np.arange(n_tables)[:, None]
        padded = np.zeros((n_tables, 2 * _N_LEVELS))
        cdf = padded[:, _N_LEVELS:]
        shifted = sliding_window_view(padded, _N_LEVELS, axis=1)[:, ::-1]
        limit = costs.max(axis=2).sum(axis=1).max() + 1
        for _ in range(2):
            step = limit / _N_LEVELS
            levels = np.minimum(np.ceil(costs / step), _N_LEVELS).astype(np.int64)
            cdf[:] = 1
            for function in range(n_functions):
                slot_cdfs = shifted[tables, levels[:, function]]
                cdf[:] = np.einsum("ts,tsl->tl", probs[:, function], slot_cdfs)
            n_below_target = np.count_nonzero(
                1 - np.prod(1 - cdf, axis=0) < target_recall
            )
            limit = step * max(n_below_target, 1)
        return float(limit)

    def within_limits(
        self, points: np.ndarray, limits: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each bucket with the indices of the centred points whose cost limit covers it.

        An infinite limit covers only the first table, since it already contains every vector.
        """
        weights = _N_SLOTS ** np.arange(self.shifts.shape[1])
        for table, (projections, shifts) in enumerate(
            zip(self.projections, self.shifts)
        ):
            active_idx = np.flatnonzero(np.isfinite(limits) | (table == 0))
            if not len(active_idx):
                continue
            costs = _slot_costs((points @ projections.T + shifts)[active_idx]).reshape(
                len(active_idx), -1
            )
            table_buckets = buckets[buckets // self.buckets_per_table == table]
            bounds = limits[active_idx]
            batch_size = max(_COSTS_PER_STEP // max(costs.shape), 1)
            for start in range(0, len(table_buckets), batch_size):
                batch = table_buckets[start : start + batch_size]
                slots = np.eye(_N_SLOTS)[batch[:, None] // weights % _N_SLOTS]
                is_covered = slots.reshape(len(batch), -1) @ costs.T <= bounds
                yield from zip(
                    batch, (active_idx[np.flatnonzero(mask)] for mask in is_covered)
                )

    def _slots(
        self, point: np.ndarray, scatter: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's cost and probability of holding a neighbour, by table and function."""
        projected = self.projections @ point + self.shifts
        edge_offsets = _SLOT_EDGES - projected[..., None]
        sigma = scatter / (_SLOT_WIDTH * self.deviation)
        probs = np.maximum(np.diff(_erf(edge_offsets / sigma / math.sqrt(2))) / 2, 1e-9)
        return _slot_costs(projected), probs


def _slot_costs(projected: np.ndarray) -> np.ndarray:
    """Return the squared distance from each projected value to each slot."""
    distances = np.clip(projected[..., None], _SLOT_EDGES[:-1], _SLOT_EDGES[1:])
    distances -= projected[..., None]
    return np.square(distances, out=distances)


def _perturbations(
    slots: list[tuple[float, int, float]],
) -> list[tuple[float, int, float]]:
    """Return (cost, key delta, probability ratio) for each alternative to the nearest slot."""
    (_, base_key, base_prob), *other_slots = slots
    return [(cost, key - base_key, prob / base_prob) for cost, key, prob in other_slots]
