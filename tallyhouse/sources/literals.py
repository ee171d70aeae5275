"""DataFrames built from literal values instead of files."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small inline table. Unlike ``createDataFrame``, this needs no Python workers."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    typed_array = F.array(*structs).cast(ArrayType(StructType.fromDDL(schema_ddl)))
    return (
        spark.range(1, numPartitions=1)
        .where(F.lit(bool(structs)))
        .select(F.inline(typed_array))
    )


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )
