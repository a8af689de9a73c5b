"""Allocate a budget across sources and assign each source's blocks to shards.

Under a uniform shuffle of all blocks, a shard's per-source block counts would follow a multivariate
hypergeometric distribution. A binary tree samples those counts directly by recursively splitting
the quotas between the two halves of the shard range. Each node has its own seed, so a task can
compute its shard's counts independently, and the counts of all shards sum to the quotas exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

# NumPy's hypergeometric sampler requires a population smaller than 10^9.
MAX_BLOCKS = 1 << 29

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess to sources still below their caps."""
    shares = [Fraction(0)] * len(weights)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        shares[i] = min(
            budget * positive_weights[i] / remaining_weight, Fraction(caps[i])
        )
        budget -= shares[i]
        remaining_weight -= positive_weights[i]
    return shares


@dataclass(frozen=True)
class SplittingTree:
    """Assigns blocks to shards, given each source's available (`sizes`) and `wanted` word counts.

    A source contributes all its blocks once per full epoch, and its first blocks for the remainder.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    n_shards: int
    seed: int

    @cached_property
    def quotas(self) -> np.ndarray:
        """The number of blocks each source contributes."""
        n_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return n_epochs * self._n_blocks(self.sizes) + self._n_blocks(remainder)

    def draw(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's per-source offsets (blocks in earlier shards) and block counts."""
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        total = int(self.quotas.sum())
        low, high = 0, self.n_shards
        while high - low > 1:
            mid = (low + high) // 2
            n_left = total * mid // self.n_shards - total * low // self.n_shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, n_left)
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts

    def blocks(self, shard: int) -> Iterator[tuple[int, int, int]]:
        """Yield (source, epoch, block index) for the shard's slice of each permuted source."""
        offsets, counts = self.draw(shard)
        for source in np.flatnonzero(counts).tolist():
            per_epoch = int(self._n_blocks(self.sizes[source]))
            quota = int(self.quotas[source])
            for position in range(offsets[source], offsets[source] + counts[source]):
                epoch, index = divmod(position, per_epoch)
                epoch_size = min(per_epoch, quota - epoch * per_epoch)
                yield source, epoch, self._permuted(
                    index, epoch_size, f"{source} {epoch}"
                )

    def _n_blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def _permuted(self, index: int, size: int, salt: str) -> int:
        """Apply a constant-memory affine permutation that maps adjacent indices far apart."""
        stride = round(size * _GOLDEN_SECTION)
        while math.gcd(stride, size) != 1:
            stride += 1
        return (
            stride * index + xxhash.xxh3_64_intdigest(salt.encode(), self.seed)
        ) % size
