"""Document id sets encoded as bitmaps, one per block of 64 consecutive ids.

The bitmaps are used to join filter results back to the documents. Consecutive ids cost about a byte
each to broadcast, which avoids shuffling the documents even when an id list would be too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.frames import max_broadcast_rows, store, temp_column_name
from moodline.storage.scratch import materialize

_BLOCK_BITS = 6


def id_block() -> Column:
    """Return the index of the block containing the row's `doc_id`."""
    return F.shiftright(F.col("doc_id").cast("bigint"), _BLOCK_BITS)


def block_bitmap() -> Column:
    """Aggregate the `doc_id` values of one block into a bitmap."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), _id_bit_position())
    )


def bitmap_contains_id(bitmap: Column) -> Column:
    """Check whether the bit for the row's `doc_id` is set in its block's bitmap."""
    return F.bit_get(bitmap, _id_bit_position()) == 1


def join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Run an exact `semi` or `anti` join on `doc_id`. Duplicate ids are allowed; nulls never match.

    The documents are shuffled only if the bitmap table is too large to broadcast.
    """
    block_col = temp_column_name()
    bitmap_col = temp_column_name()
    blocks = store(
        ids.groupBy(id_block().alias(block_col)).agg(block_bitmap().alias(bitmap_col))
    )
    join_condition = (id_block() == F.col(block_col)) & bitmap_contains_id(
        F.col(bitmap_col)
    )
    return documents.join(blocks.for_join(), join_condition, how)


def with_folded_bitmaps(
    documents: DataFrame, blocks: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add the bitmap columns `names` to each document from rows of a block index and its bitmaps.

    Blocks are merged by bitwise OR into as many buckets as can be broadcast, so the documents are
    never shuffled. This allows false positives but no false negatives, so matches are candidates
    to verify afterwards. Rows with a null id or in an empty bucket get null bitmaps.
    """
    bucket_col = temp_column_name()
    # An odd bucket count also spreads out ids that increase in power-of-two steps.
    n_buckets = max(max_broadcast_rows(blocks) - 1, 0) | 1
    buckets = blocks.toDF(bucket_col, *names).groupBy(
        F.pmod(bucket_col, n_buckets).alias(bucket_col)
    )
    merged = materialize(buckets.agg(*(F.bit_or(name).alias(name) for name in names)))
    join_condition = F.pmod(id_block(), n_buckets) == F.col(bucket_col)
    return documents.join(F.broadcast(merged), join_condition, "left").drop(bucket_col)


def _id_bit_position() -> Column:
    return F.pmod("doc_id", 1 << _BLOCK_BITS).cast("int")
