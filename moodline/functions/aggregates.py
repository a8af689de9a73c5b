"""Shared helpers for building aggregates, structs and literals."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def sums(*names: str) -> list[Column]:
    """Sum each named column, aliasing the result to the same name."""
    return [F.sum(name).alias(name) for name in names]


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows matching `condition`, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def complex_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding `F.lit`'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def build_struct(**fields: object) -> Column:
    """Build a struct from columns and literals, using the keywords as field names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
