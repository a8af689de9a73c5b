"""An inverted index from trigrams to documents, built using only DataFrame operations.

Each posting is a bitmap over a block of 64 consecutive IDs. Boolean queries run as bitwise AND and
OR within each block, so even a trigram found in every document is never aggregated in one task.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.parsing import evaluate_once
from moodline.llm.frames import sanitize_text
from moodline.llm.id_bitmaps import block_bitmap, id_block
from moodline.llm.trigram_queries import Query

_CHUNK_BYTES = 4096


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings for the full, lowercased texts: `trigram` (3 bytes, hashed), `block`, `bitmap`.

    A persisted full index can serve any later query. For one-off use, pass `trigrams` to index a
    subset. Rows with a null `doc_id` are skipped, and rows with the same `doc_id` share postings.
    """
    content = F.lower(sanitize_text("text")).cast("binary").alias("content")
    last_position = F.greatest(F.length("content"), F.lit(1))
    chunk_starts = F.sequence(F.lit(1), last_position, F.lit(_CHUNK_BYTES))
    trigram_starts = F.sequence(F.lit(1), F.greatest(F.length("chunk") - 2, F.lit(1)))
    occurrences = (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", content)
        .select("doc_id", "content", F.explode(chunk_starts).alias("at"))
        .select(
            "doc_id",
            F.substring("content", F.col("at"), _CHUNK_BYTES + 2).alias("chunk"),
        )
        .select("doc_id", "chunk", F.explode(trigram_starts).alias("at"))
        .select("doc_id", F.hash(F.substring("chunk", F.col("at"), 3)).alias("trigram"))
    )
    if trigrams is not None:
        occurrences = occurrences.filter(
            F.col("trigram").isin(*map(_trigram_key, sorted(trigrams)))
        )
    postings = occurrences.groupBy("trigram", id_block().alias("block"))
    return postings.agg(block_bitmap().alias("bitmap"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that contains a candidate, with one candidate bitmap column per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.filter(F.col("trigram").isin(*map(_trigram_key, trigrams)))
        .groupBy("block")
        .agg(postings)
    )
    bitmaps = evaluate_once(F.array(*map(_candidate_bitmap, queries))).alias("bitmaps")
    candidates = blocks.select("block", bitmaps).filter(
        F.exists("bitmaps", lambda bitmap: bitmap != 0)
    )
    return candidates.select(
        "block", *(F.col("bitmaps")[i].alias(f"_{i}") for i in range(len(queries)))
    )


def _trigram_key(trigram: str) -> Column:
    return F.hash(F.lit(trigram.encode()))


def _candidate_bitmap(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[_trigram_key(query)], F.lit(0))
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(combine, map(_candidate_bitmap, sorted(query.terms, key=repr)))
