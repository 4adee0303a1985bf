"""Helpers for building column expressions and reshaping DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name. String values are treated as column names."""
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def conform(rows: DataFrame, schema: StructType, *extra: Column) -> DataFrame:
    """Select and cast the columns of ``schema`` in schema order, followed by any ``extra`` columns."""
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return rows.select(*map(F.expr, cast_exprs), *extra)


def named_struct(**fields: Column | str) -> Column:
    """Build a struct column with the given fields."""
    return F.struct(*alias_columns(**fields))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, so that several projections share a single scan."""
    return F.inline(F.array(*structs))


def all_not_null(*col_names: str) -> Column:
    """Build a predicate that requires all named columns to be non-null and can be pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deeply nested expressions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def evaluate_once(rows: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from recomputing the named columns.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse each message
    or frame several times. A generator acts as a pushdown barrier, so the columns are passed through one
    that yields a single row. Filters on other columns are still pushed down to the scan.
    """
    other_cols = [name for name in rows.columns if name not in col_names]
    return rows.select(*other_cols, explode_structs(F.struct(*col_names)))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be positive), exploding in chunks to avoid large arrays."""
    chunk_size = 1 << 16
    chunk_start = F.col("_first_copy")
    return (
        rows.withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size))),
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + chunk_size - 1, num_copies)
                )
            ),
        )
        .drop("_first_copy", "_copy")
    )
