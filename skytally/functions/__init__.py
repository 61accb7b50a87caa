"""Column expressions whose results are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so downstream filters do not re-evaluate it.

    Predicate pushdown inlines an expression into every pushed filter, but Spark never pushes a
    filter on a generated column below its generator.
    """
    return F.explode(F.array(expr))
