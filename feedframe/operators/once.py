"""Computing costly columns exactly once per row.

Catalyst substitutes a column's expression into every later reference when it
pushes a filter down or merges projections, so an expensive expression (a JSON
parse, a schema walk) referenced several times can run several times per row,
and a filter on it can sink below a repartition into the scan task. Producing
the columns from a one-row generator fixes both: generator output is never
substituted, and filters above it stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(packed)))
