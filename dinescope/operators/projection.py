"""A projection that blocks predicate pushdown to avoid re-evaluating expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.text import quoted


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, for expensive expressions used by downstream filters.

    When Spark pushes a filter below a projection, it copies each expression once per reference.
    Pushdown stops at a generator, so the values are emitted through a single-row generator.
    """
    values_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, F.inline(F.array(values_struct))).select(
        *map(quoted, output_cols)
    )
