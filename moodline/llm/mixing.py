"""Weighted mixing of sources into shards that are each representative of the whole mix.

Each source's documents are concatenated in random order and split into blocks of words; a document
belongs to the block in which it starts. A `SplittingTree` distributes each source's exact block
quota across the shards, and each shard is then shuffled independently.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.llm.batches import numbers, offsets_from_sizes
from moodline.llm.block_quotas import MAX_BLOCKS, SplittingTree, allocate_capped_shares
from moodline.llm.frames import ScratchTable, prepare_python_tasks, store, sanitize_text
from moodline.operators.ordering import add_running_totals
from moodline.storage.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 1_000_000

_SPACE = r"\x20\x09-\x0D"
_BLOCK_COLUMNS = ("source_no", "epoch", "block_no")


@dataclass(frozen=True)
class Mixer:
    """Configuration for a data mix. Sizes are counts of words delimited by ASCII whitespace.

    Attributes:
        weights: A mapping from source name to weight, with 0 for unlisted sources, or a function
            that returns the weights given the names sorted by code point, nulls last.
        volume: Size of the mix as a fraction of the total size of all sources.
        max_epochs: Maximum number of times a document is sampled. Any resulting shortfall in a
            source is redistributed to the other sources by weight.
        whole_documents: By default, the last document sampled from a source is truncated to meet
            the target exactly. If set, it is kept whole or dropped, whichever is closer.
        block_words: Block size, increased if the mix would exceed `MAX_BLOCKS` blocks.
        shard_words: Shard size, reduced if there would be fewer than `min_shards` shards.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 1 << 22
    min_shards: int = 64
    seed: int = 0

    def mix(self, documents: DataFrame) -> "Mix":
        """Plan a mix of rows with `doc_id`, `source` and `text`, without shuffling the text.

        Null is treated as a separate source. Null texts and texts without words are never sampled.
        Duplicate rows and rows with a null ID are treated as regular documents. The plan depends on
        the rows and the seed, not on row order. One total per source is collected to the driver, so
        more than `MAX_SOURCES` sources raises `ValueError`.
        """
        spark = documents.sparkSession
        n_words = F.regexp_count(sanitize_text("text"), F.lit(f"[^{_SPACE}]+"))
        doc_sizes = materialize(
            documents.select(
                "doc_id",
                "source",
                n_words.cast("bigint").alias("size"),
                _row_key(),
                F.monotonically_increasing_id().alias("row_no"),
            )
        ).withColumn("source_hash", F.xxhash64("source"))
        sources = self._plan_sources(doc_sizes)
        source_plan = ScratchTable(
            spark.createDataFrame(sources), len(sources)
        ).for_join()
        random_key = F.xxhash64(F.lit(self.seed), "doc_id", "size")
        sort_key = F.struct("source_no", random_key, "row_key", "row_no")
        joined = doc_sizes.drop("source").join(source_plan, "source_hash")
        rows, _ = add_running_totals(joined, sort_key, end="size")
        rows = materialize(
            rows.withColumn("start", F.expr("end - size - source_start"))
        )

        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(self.seed), "end", "epoch"), "end", "epoch"
        )
        tree = self._tree(sources)
        draws = self._draws(rows, tree).join(
            _assign_blocks_to_shards(spark, tree), list(_BLOCK_COLUMNS)
        )
        draws = draws.withColumn("position", F.row_number().over(shard_window) - 1)
        return Mix(documents, rows, draws, tree.n_shards)

    def _plan_sources(self, doc_sizes: DataFrame) -> pa.Table:
        totals = doc_sizes.groupBy(
            F.make_valid_utf8("source").alias("name"), "source_hash"
        ).sum("size")
        collected = totals.limit(MAX_SOURCES + 1).toArrow()
        if len(collected) > MAX_SOURCES:
            raise ValueError(f"`source` has more than {MAX_SOURCES} different values")
        names, hashes, sizes = collected.sort_by(
            [(name, "ascending") for name in collected.column_names]
        )
        names = names.to_pylist()
        weights = self.weights
        weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        caps = [self.max_epochs * size for size in sizes.to_pylist()]
        targets = allocate_capped_shares(
            Fraction(str(self.volume)) * sum(sizes.to_pylist()), weights, caps
        )
        return pa.table(
            {
                "source_hash": hashes,
                "source_no": np.arange(len(names)),
                "source_start": offsets_from_sizes(numbers(sizes))[:-1],
                "source_size": sizes,
                "target": np.array(targets, float),
                "wanted": np.array([round(target) for target in targets], np.int64),
            }
        )

    def _draws(self, rows: DataFrame, tree: SplittingTree) -> DataFrame:
        """Return one row per document draw, with its `epoch`, `block_no` and word count `taken`."""
        remaining_words = F.expr("wanted - epoch * source_size - start")
        size = F.col("size")
        sampled_words = F.least(size, remaining_words)
        if self.whole_documents:
            sampled_words = F.when(2 * remaining_words >= size, size)
        return (
            rows.withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumns(
                {
                    "taken": sampled_words,
                    "block_no": F.expr(f"start div {tree.block_words}"),
                }
            )
            .filter("taken > 0")
        )

    def _tree(self, sources: pa.Table) -> SplittingTree:
        sizes = numbers(sources["source_size"])
        targets = numbers(sources["wanted"])
        block_words = max(self.block_words, math.ceil(targets.sum() / MAX_BLOCKS))
        n_shards = max(self.min_shards, math.ceil(targets.sum() / self.shard_words))
        return SplittingTree(sizes, targets, block_words, n_shards, self.seed)


@dataclass(frozen=True)
class Mix:
    """The sampling and sharding plan for a data mix.

    Attributes:
        rows: One row per input row.
        draws: One row per document draw, with its `shard` and its `position` within that shard.
    """

    input: DataFrame
    rows: DataFrame
    draws: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and sampled word count `taken`."""
        draw_stats = self.draws.groupBy("row_no").agg(
            F.sum("taken").alias("taken"),
            F.count("*").alias("n_draws"),
            F.min("shard").alias("first_shard"),
        )
        rows = self.rows.select("row_no", "doc_id", "size", "source_size", "target")
        return (
            rows.join(draw_stats, "row_no", "left")
            .fillna(0, ["taken", "n_draws"])
            .drop("row_no")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per draw, with one partition per shard sorted by position.

        This limits each task to one shard. The text is shuffled into its shard, and needs an earlier
        shuffle only if the draws are too large to broadcast or the input has exact duplicate rows.
        """
        keyed = self.input.select(_row_key(), F.struct("*").alias("row"))
        if not self.rows.groupBy("row_key").count().filter("count > 1").isEmpty():
            keyed = keyed.dropDuplicates(["row_key"])
        draws = store(
            self.draws.select("row_key.*", "shard", "position", "size", "taken")
        )
        sampled = keyed.select("row_key.*", "row").join(
            draws.for_join(), ["id_hash", "row_hash"]
        )
        prefix_pattern = F.format_string(
            rf"\A(?:[{_SPACE}]*+[^{_SPACE}]++){{%d}}+", "taken"
        )
        truncated = F.col("row").withField(
            "text", F.regexp_substr("row.text", prefix_pattern)
        )
        row = F.when(F.col("taken") < F.col("size"), truncated).otherwise(F.col("row"))
        shards = sampled.repartitionById(self.n_shards, F.col("shard").cast("int"))
        return (
            shards.sortWithinPartitions("position")
            .select(row.alias("row"))
            .select("row.*")
        )


def _row_key() -> Column:
    """Build a key from an ID hash and a full-row hash that distinguishes rows with the same ID."""
    row_hash = F.xxhash64(
        F.struct("*").cast("string"), F.isnull("text"), F.isnull("source")
    )
    return build_struct(id_hash=F.xxhash64("doc_id"), row_hash=row_hash).alias(
        "row_key"
    )


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    """Return one row per block with its assigned `shard`."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rows = np.array([(*block, shard) for block in tree.blocks(shard)], np.int64)
            yield pa.record_batch([*rows.reshape(-1, 4).T], [*_BLOCK_COLUMNS, "shard"])

    prepare_python_tasks(spark)
    schema = ", ".join(f"{name} bigint" for name in (*_BLOCK_COLUMNS, "shard"))
    # Force a sort-merge join: Spark would estimate one row per shard and broadcast the blocks.
    return (
        spark.range(tree.n_shards)
        .mapInArrow(generate_assignments, schema)
        .hint("merge")
    )
