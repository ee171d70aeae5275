"""General column helpers. Like Spark's built-in functions, they accept a Column or a column name."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_null(*columns: ColumnOrName) -> Column:
    return reduce(or_, map(F.isnull, columns))


def row_as_json() -> Column:
    """Serialize the row as a JSON object, including null fields."""
    return F.to_json(F.struct("*"), {"ignoreNullFields": "false"})


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression, but never below a generator.
    """
    return F.explode(F.array(expr))
