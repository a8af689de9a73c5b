"""Summary tables of global aggregates over a DataFrame."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.select(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
