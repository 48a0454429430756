"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def once(value: Column) -> Column:
    """Evaluate `value` once per row, however many downstream filters and projections use it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    re-evaluates an expensive regex for every reference. Wrapping it in a generator blocks this
    predicate pushdown. Use the result directly in `select` or `withColumn`.
    """
    return F.explode(F.array(value))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def deterministic_max_by(count: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the `value` with the highest `count` in a group, breaking ties by smallest `value`.

    Unlike with `F.max_by`, the result does not depend on row order.
    """
    return F.min(F.struct(-as_column(count), as_column(value).alias("value"))).value
