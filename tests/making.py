"""Factories for building small test datasets."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEED_SCHEMAS


def make_df(ddl: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples. Dates, timestamps and decimals may be given as strings."""
    names = StructType.fromDDL(ddl).names
    return SparkSession.active().createDataFrame(
        _to_arrow_table(ddl, [dict(zip(names, row)) for row in rows]), ddl
    )


def feed(feed_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the feed's schema. Omitted columns default to null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(FEED_SCHEMAS[feed_name], rows), FEED_SCHEMAS[feed_name]
    )


def write_feed_file(
    output_dir: Path, feed_name: str, *rows: dict, stamps: str | None = None
) -> None:
    """Write feed rows to a new Parquet file in ``output_dir``. ``stamps`` is the DDL for any extra columns."""
    output_dir.mkdir(parents=True, exist_ok=True)
    ddl = ", ".join(filter(None, (FEED_SCHEMAS[feed_name], stamps)))
    pq.write_table(_to_arrow_table(ddl, rows), output_dir / f"{uuid4().hex}.parquet")


def make_source_feeds(base_dir: Path, **rows: list[dict]) -> Feeds:
    """Create a new source directory containing every feed. Feeds are empty unless rows are provided."""
    base_dir = base_dir / uuid4().hex
    for feed_name in FEED_SCHEMAS:
        write_feed_file(
            base_dir / f"{feed_name}.parquet", feed_name, *rows.get(feed_name, [])
        )
    return Feeds(SparkSession.active(), str(base_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized_rows = [
        tuple(str(v) if isinstance(v, (date, Decimal)) else v for v in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is None, value) for value in row]
    )


def order(
    order_id: str, day: str = "2025-06-01", amount: str | None = "100", **overrides
) -> dict:
    base_row = {
        "source_system": "S",
        "order_id": order_id,
        "order_line": 1,
        "customer_id": "C",
    }
    return base_row | {"order_date": day, "order_amount_lcl": amount} | overrides


def invoice(
    invoice_id: str,
    order_id: str | None,
    day: str = "2025-06-02",
    amount: str = "100",
    **overrides,
) -> dict:
    base_row = {
        "source_system": "S",
        "invoice_id": invoice_id,
        "invoice_line": 1,
        "order_id": order_id,
        "order_line": 1,
    }
    return base_row | {"invoice_date": day, "invoice_amount_lcl": amount} | overrides


def payment(
    payment_id: str,
    invoice_id: str | None,
    day: str = "2025-06-03",
    amount: str = "100",
    **overrides,
) -> dict:
    base_row = {
        "source_system": "S",
        "payment_id": payment_id,
        "invoice_id": invoice_id,
        "invoice_line": 1,
    }
    return (
        base_row
        | {"payment_date": day, "payment_amount_lcl": amount, "cleared_flag": True}
        | overrides
    )


def make_transaction(
    transaction_id: str,
    day: str,
    kind: str = "BUY",
    amount: str | None = "10",
    **overrides,
) -> dict:
    base_row = {
        "transaction_id": transaction_id,
        "account_id": "A",
        "fund_id": "F",
        "transaction_type": kind,
    }
    return base_row | {"transaction_date": day, "net_amount": amount} | overrides


def statement(
    query_id: str,
    text: str | None = "select 1",
    at: str = "2025-06-26 10:00",
    **overrides,
) -> dict:
    base_row = {
        "query_id": query_id,
        "query_text": text,
        "start_time": at,
        "warehouse_name": "W",
    }
    return (
        base_row
        | {
            "query_type": "SELECT",
            "execution_status": "SUCCESS",
            "total_elapsed_time": 1000,
        }
        | overrides
    )


def _to_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    typed_rows = [
        {
            name: _coerce_value(value, schema.field(name).type)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def _coerce_value(value, kind: pa.DataType):
    if not isinstance(value, str) or pa.types.is_string(kind):
        return value
    if pa.types.is_decimal(kind):
        return Decimal(value)
    return (
        datetime.fromisoformat(value)
        if pa.types.is_timestamp(kind)
        else date.fromisoformat(value)
    )
