"""Skew-aware many-to-one joins against lookup tables of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct, total
from moodline.storage.scratch import materialize, materialize_with_totals

BROADCAST_LIMIT_SETTING = "spark.moodline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, None) or DEFAULT_BROADCAST_LIMIT)


@dataclass(frozen=True)
class Size:
    """A table's row count and total key size in bytes."""

    n_rows: int = 0
    key_bytes: int = 0

    def __add__(self, other: "Size") -> "Size":
        return Size(self.n_rows + other.n_rows, self.key_bytes + other.key_bytes)

    @staticmethod
    def aggregate(key: str, where: Column | None = None) -> Column:
        """Build a struct of this class's fields, aggregated over the rows matching `where`."""
        return build_struct(
            n_rows=total(F.lit(1), where), key_bytes=total(_key_bytes(key), where)
        )


def _key_bytes(key: str) -> Column:
    return F.octet_length(F.col(key).cast("string"))


@dataclass(frozen=True)
class Lookup:
    """A lookup table of numeric values, with a unique join key and a known size.

    Attributes:
        n_values: The number of additional values per row nested in arrays or structs.
    """

    table: DataFrame
    key: str
    size: Size
    n_values: int = 0

    @classmethod
    def store(cls, table: DataFrame, key: str) -> "Lookup":
        """Materialize a table and measure its size in the same pass."""
        materialized, totals = materialize_with_totals(table, size=Size.aggregate(key))
        return cls(materialized, key, Size(**totals["size"]))

    def staged(self, texts: DataFrame) -> DataFrame:
        """Materialize expensive input before exploding its keys, if `join` scans it repeatedly."""
        return texts if self._is_small else materialize(texts)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `facts`; `how` is `inner` or `left`.

        A table within the broadcast limit is broadcast, which avoids shuffling `facts`. For larger
        tables, only the rows for hot keys are broadcast; in a micro-batch these usually cover all
        facts. The remaining facts have no skewed keys and use a sort-merge join.
        `facts` is not materialized and may be recomputed, so it must be deterministic.
        """
        if self._is_small:
            return facts.join(F.broadcast(self.table), self.key, how)

        hot_keys, all_keys_hot = self._hot_keys(facts)
        hot_entries = F.broadcast(
            self.table.join(F.broadcast(hot_keys), self.key, "semi")
        )
        if all_keys_hot:
            return facts.join(hot_entries, self.key, how)

        flagged = facts.join(F.broadcast(hot_keys), self.key, "left")
        is_hot_or_null = F.col("n_uses").isNotNull() | F.col(self.key).isNull()
        broadcast_joined = flagged.filter(is_hot_or_null).join(
            hot_entries, self.key, how
        )
        merge_joined = flagged.filter(~is_hot_or_null).join(
            self.table.hint("merge"), self.key, how
        )
        return broadcast_joined.unionByName(merge_joined).drop("n_uses")

    @property
    def _row_bytes(self) -> int:
        return _BYTES_PER_ROW + _BYTES_PER_VALUE * (
            len(self.table.columns) + self.n_values
        )

    @property
    def _is_small(self) -> bool:
        n_bytes = self.size.key_bytes + self.size.n_rows * self._row_bytes
        return n_bytes <= get_broadcast_limit(self.table.sparkSession)

    def _hot_keys(self, facts: DataFrame) -> tuple[DataFrame, bool]:
        """Return the keys to broadcast, and whether they cover all non-null keys in `facts`.

        A key is hot if its relative frequency in `facts` is at least its lookup row's fraction of
        the broadcast limit. The frequencies sum to 1, so the hot rows always fit within the limit.
        """
        limit = get_broadcast_limit(self.table.sparkSession)
        n_bytes = _key_bytes(self.key) + self._row_bytes
        key_counts, totals = materialize_with_totals(
            facts.dropna(subset=self.key)
            .groupBy(self.key)
            .agg(F.count("*").alias("n_uses")),
            n_facts=total("n_uses"),
            n_bytes=total(n_bytes),
        )
        if totals["n_bytes"] <= limit:
            return key_counts, True
        return (
            key_counts.filter(n_bytes <= F.col("n_uses") * (limit / totals["n_facts"])),
            False,
        )
