"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Each piece goes
into the open sequence, of any length, with the least free capacity that fits it. If none fits, a
new sequence is opened at the length with the lowest cost per token. Finally, each sequence is
downsized to the cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.frames import prepare_python_tasks, sanitize_text
from moodline.llm.tokenizer import Tokenizer
from moodline.operators.ordering import add_row_index
from moodline.storage.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "text_hash", "doc_tokens", "start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "offset")


def step_cost(length: int) -> float:
    """Estimate a sequence's training cost: fixed overhead, per-token work and attention."""
    return 64 + length + length**2 / 65536


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences, given the allowed `lengths` and a `cost` function of length.

    Attributes:
        pieces_per_shard: Maximum number of pieces that one task packs together.
    """

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    cost: Callable[[int], float] = step_cost
    pieces_per_shard: int = 8192

    def pack(self, documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Pack every token of every `text` exactly once, and return one row per piece.

        A piece spans `n_tokens` tokens from `start` in a text of `doc_tokens` tokens, identified by
        `doc_id` and `text_hash`. It is placed at `offset` in sequence `sequence_id`, of length
        `sequence_length`. Only documents over the maximum sequence length are split. A null or
        empty text gives one row without a sequence. Duplicate rows and rows with a null id are
        packed normally. The result does not depend on row order, and no other columns are read.
        """
        prepare_python_tasks(documents.sparkSession)
        token_counts = materialize(
            tokenizer.with_counts(_with_text_hash(documents)).select(
                "doc_id",
                "text_hash",
                F.col("n_tokens").alias("doc_tokens"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        max_length = F.lit(max(self.lengths))
        doc_tokens = F.col("doc_tokens")
        pieces = token_counts.withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.greatest(doc_tokens - 1, F.lit(0)), max_length)
            ),
        ).withColumn("n_tokens", F.least(doc_tokens - F.col("start"), max_length))
        non_empty = pieces.filter("n_tokens > 0")

        # Assign pieces round-robin in length order, so all shards get the same length distribution.
        n_shards = max(math.ceil(non_empty.count() / self.pieces_per_shard), 1)
        ranked = add_row_index(
            non_empty, F.struct(*reversed(_PIECE_COLUMNS), "row_no"), "rank"
        )
        shards = ranked.select(
            *_PIECE_COLUMNS,
            (F.col("rank") % n_shards).alias("shard"),
            F.xxhash64("rank").alias("tie_break"),
        )
        null_placement = (
            F.lit(None).cast("bigint").alias(name) for name in _PLACEMENT_COLUMNS
        )
        unplaced = pieces.filter("n_tokens = 0").select(
            *_PIECE_COLUMNS, *null_placement
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by(
                [("n_tokens", "descending"), ("tie_break", "ascending")]
            )
            bin_idx, length, offset = map(
                pa.array, zip(*self.fit(shard["n_tokens"].to_pylist()))
            )
            sequence_id = pc.add(
                pc.multiply(shard["shard"], self.pieces_per_shard), bin_idx
            )
            columns = [
                *shard.select(_PIECE_COLUMNS).columns,
                sequence_id,
                length,
                offset,
            ]
            return pa.table(columns, [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS])

        return (
            shards.groupBy("shard")
            .applyInArrow(pack_shard, unplaced.schema)
            .union(unplaced)
        )

    def fit(self, sizes: Sequence[int]) -> list[tuple[int, int, int]]:
        """Return (sequence index, sequence length, offset) per piece, given descending `sizes`."""
        costs = {length: self.cost(length) for length in sorted(self.lengths)}
        open_bins: list[tuple[int, int]] = []
        loads, placements, n_unplaced = [], [], sum(sizes)

        def choose_length(size: int, max_tokens: int) -> int:
            """Return the length >= `size` that is cheapest per token, filled up to `max_tokens`."""
            feasible = (length for length in costs if length >= size)
            return min(
                feasible, key=lambda length: costs[length] / min(length, max_tokens)
            )

        for size in sizes:
            best_fit = bisect_left(open_bins, (size, 0))
            if best_fit < len(open_bins):
                free_capacity, bin_idx = open_bins.pop(best_fit)
            else:
                free_capacity, bin_idx = choose_length(size, n_unplaced), len(loads)
                loads.append(0)
            placements.append((bin_idx, loads[bin_idx]))
            loads[bin_idx] += size
            n_unplaced -= size
            if free_capacity > size:
                insort(open_bins, (free_capacity - size, bin_idx))
        final_lengths = [choose_length(load, load) for load in loads]
        return [
            (bin_idx, final_lengths[bin_idx], offset) for bin_idx, offset in placements
        ]


def assemble_sequences(
    pieces: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per sequence from `pack`, with its unpadded `tokens` and piece `offsets`."""
    texts = _with_text_hash(documents).dropDuplicates(["doc_id", "text_hash"])
    encoded = materialize(tokenizer.with_tokens(texts).drop("text")).toDF(
        "id", "hash", "tokens"
    )
    joined = pieces.join(
        encoded, F.expr("doc_id <=> id AND text_hash = hash AND n_tokens > 0")
    )
    piece = F.struct(
        "offset", F.slice("tokens", F.col("start") + 1, "n_tokens").alias("tokens")
    )
    sorted_pieces = F.sort_array(F.collect_list(piece))
    return joined.groupBy("sequence_id", "sequence_length").agg(
        F.flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _with_text_hash(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", F.xxhash64(sanitize_text("text")).alias("text_hash"), "text"
    )
